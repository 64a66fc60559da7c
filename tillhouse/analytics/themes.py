"""Topic modelling for complaints. The number of themes is inferred from the data, and words are not hashed.

Themes are discovered greedily. A word is an anchor candidate if it is overrepresented in unassigned complaints
relative to both other reviews and earlier themes. The candidate most correlated with the other candidates is chosen,
since generic negative words correlate with none. Unassigned complaints containing words associated with the anchor are
then assigned to the theme. Once no word qualifies, these assignments initialize a mixture model of word distributions,
which soft-assigns every complaint.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, posexplode

from tillhouse.analytics.comments import tokenize_reviews, compute_word_log_ratios
from tillhouse.operators.joins import lookup_join, semi_join
from tillhouse.plans.star import Star
from tillhouse.session import checkpoint

# Minimum z-scores for a word to anchor a theme and to be associated with an anchor.
ANCHOR_Z_THRESHOLD = 4
MEMBER_Z_THRESHOLD = 3

# Number of top candidates by z-score considered for each anchor. The rest stay eligible for later themes.
MAX_ANCHOR_CANDIDATES = 20
EM_ITERATIONS = 3
WORDS_IN_LABEL = 6


def complaint_themes(
    star: Star, reviews: DataFrame | None = None, least_share: float = 0.01
) -> DataFrame:
    """Extract recurring themes from low-score reviews and compute their weight per category.

    A complaint is an order whose low-score review has a title or message; `reviews` defaults to `dim_review`. Each
    complaint is soft-assigned to themes and counted in every category of its order. A theme's anchor must appear in at
    least `least_share` of complaints. Theme 0 is the background theme for unmatched text and has no `theme_words`.

    Per category and theme, `theme_complaints` is the sum of membership weights, `theme_weight` is that sum divided by
    the category's `complaint_count`, and `late_share` is the weighted fraction delivered late.
    """
    memberships, labels = find_themes(
        tokenize_reviews(star.table("dim_review") if reviews is None else reviews),
        least_share,
    )
    category = "product_category_name_english"
    order_categories = star.lines(category, "is_late").drop("order_item_id").distinct()
    agg_exprs = {
        "complaint_count": "count(1)",
        "theme_complaints": "sum(part)",
        "theme_weight": "avg(part)",
        "late_share": "try_divide(sum(IF(is_late, part, 0)), sum(part))",
    }
    theme_stats = order_categories.join(memberships, "order_id").groupBy(
        category, "theme_no"
    )
    theme_stats = theme_stats.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    return lookup_join(theme_stats, labels, "theme_no").select(
        category, "theme_no", "theme_words", *agg_exprs
    )


def find_themes(
    comments: DataFrame, least_share: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """Fit themes to (`order_id`, `is_low`, `words`) rows and return membership weights (`part`) and theme labels."""
    comments = checkpoint(comments.select("order_id", "is_low", "words"))
    log_ratios = checkpoint(compute_word_log_ratios(comments))
    other_review_count, other_word_count = (
        comments.filter("NOT is_low").selectExpr("count(1)", "sum(size(words))").first()
    )
    tokens = (
        comments.filter("is_low")
        .selectExpr("order_id", "explode_outer(words) AS word")
        .distinct()
    )
    tokens = checkpoint(
        lookup_join(tokens, log_ratios.select("word", "in_others"), "word")
    )

    assignments = checkpoint(
        tokens.select("order_id").distinct().withColumn("theme_no", lit(0))
    )
    complaint_count = assignments.count()
    for theme_count in count():
        theme_words = _find_next_theme(
            tokens,
            assignments.filter("theme_no = 0"),
            complaint_count,
            other_review_count,
            least_share,
        )
        if theme_words is None:
            break
        matched = (
            semi_join(tokens, theme_words, "word")
            .selectExpr("order_id", f"{theme_count + 1} AS claim")
            .distinct()
        )
        assignment_sql = "IF(theme_no = 0, coalesce(claim, 0), theme_no) AS theme_no"
        assignments = checkpoint(
            assignments.join(matched, "order_id", "left").selectExpr(
                "order_id", assignment_sql
            )
        )

    weight_cols = [f"part_{theme}" for theme in range(theme_count + 1)]
    memberships = assignments.selectExpr(
        "order_id",
        *(f"double(theme_no = {n}) AS {name}" for n, name in enumerate(weight_cols)),
    )
    for _ in range(EM_ITERATIONS if theme_count else 0):
        memberships = checkpoint(
            _run_em_step(tokens, memberships, weight_cols, other_word_count)
        )
    memberships = memberships.select(
        "order_id", posexplode(array(*weight_cols)).alias("theme_no", "part")
    )
    return memberships, _label_themes(
        semi_join(tokens, log_ratios.filter("leaning >= 2 * error"), "word"),
        memberships,
    )


def _z_score_sql(hits: str, size: int, other_hits: str, other_size: int) -> str:
    """Return SQL for the two-proportion z-score of a word's frequency in two groups. Null if either is empty."""
    pooled_rate = f"try_divide({hits} + {other_hits}, {size + other_size})"
    denominator = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * {float(size * other_size * (size + other_size))}D)"
    return f"try_divide(double({hits}) * {other_size} - double({other_hits}) * {size}, {denominator})"


def _compare_word_usage(
    tokens: DataFrame, group: DataFrame, complaint_count: int, other_review_count: int
) -> DataFrame:
    """Compute per-word z-scores for a complaint group against other reviews (`apart`) and other complaints (`own`)."""
    group_size = group.count()
    flagged = tokens.join(
        group.selectExpr("order_id", "true AS is_in"), "order_id", "left"
    ).filter("word IS NOT NULL")
    agg_exprs = F.expr("count(is_in) AS hits"), F.expr(
        "count_if(is_in IS NULL) AS rest"
    )
    counts = flagged.groupBy("word", "in_others").agg(*agg_exprs)
    counts = counts.filter(
        f"double(hits) * {other_review_count} >= 2 * double(in_others) * {group_size}"
    )
    return counts.selectExpr(
        "word",
        "hits",
        f"{_z_score_sql('hits', group_size, 'in_others', other_review_count)} AS apart",
        f"{_z_score_sql('hits', group_size, 'rest', complaint_count - group_size)} AS own",
        f"2 * double(hits) * {complaint_count - group_size} >= double(rest) * {group_size} AS is_at_home",
    )


def _find_next_theme(
    tokens: DataFrame,
    unassigned: DataFrame,
    complaint_count: int,
    other_review_count: int,
    least_share: float,
) -> DataFrame | None:
    """Return the words of the next theme, or None if no word qualifies as an anchor."""
    has_min_support = (
        f"hits >= {max(least_share * complaint_count, ANCHOR_Z_THRESHOLD)}"
    )
    is_significant = (
        f"apart >= {ANCHOR_Z_THRESHOLD} AND coalesce(own >= {ANCHOR_Z_THRESHOLD}, true)"
    )
    candidates = checkpoint(
        _compare_word_usage(
            tokens, unassigned, complaint_count, other_review_count
        ).filter(f"{has_min_support} AND {is_significant}")
    )
    top_candidates = [
        row.word
        for row in candidates.orderBy(desc("apart"), "word").take(MAX_ANCHOR_CANDIDATES)
    ]
    if not top_candidates:
        return None
    candidate_tokens = tokens.join(unassigned, "order_id", "left_semi").join(
        candidates.select("word", "hits"), "word"
    )
    is_anchor = col("word") == _select_anchor_word(
        candidate_tokens, top_candidates, unassigned.count()
    )
    cooccurring_words = _compare_word_usage(
        tokens, tokens.filter(is_anchor), complaint_count, other_review_count
    )
    return cooccurring_words.filter(
        is_anchor
        | F.expr(
            f"hits >= {MEMBER_Z_THRESHOLD} AND apart >= {MEMBER_Z_THRESHOLD} AND is_at_home"
        )
    )


def _select_anchor_word(
    tokens: DataFrame, candidates: list[str], group_size: int
) -> str:
    """Return the candidate with the largest sum of squared positive correlations with other words."""
    partners = tokens.selectExpr(
        "order_id", "word AS partner", f"hits / {group_size} AS q"
    )
    pairs = (
        tokens.filter(col("word").isin(candidates))
        .withColumn("p", col("hits") / group_size)
        .join(partners, "order_id")
    )
    squared_corr = f"try_divide(pow(greatest(count / {group_size} - p * q, 0), 2), p * (1 - p) * q * (1 - q))"
    cohesion = (
        pairs.groupBy("word", "p", "partner", "q")
        .count()
        .groupBy("word")
        .agg(F.expr(f"sum({squared_corr}) AS sum"))
    )
    return cohesion.orderBy(F.round("sum", 9).desc(), "word").first().word


def _run_em_step(
    tokens: DataFrame,
    memberships: DataFrame,
    weight_cols: list[str],
    other_word_count: int,
) -> DataFrame:
    """Run one expectation-maximisation step, using leave-one-out word counts per theme.

    Per-theme word rates are smoothed with the overall rate, so no single word gives a theme zero probability. Theme 0
    also includes word counts from the other reviews, so that it remains a background distribution.
    """
    tokens = tokens.join(memberships, "order_id")
    agg_exprs = [
        F.count("*").alias("overall"),
        *(F.sum(name).alias(f"{name}_total") for name in weight_cols),
    ]
    token_totals = tokens.agg(*agg_exprs).first()
    priors = memberships.agg(*agg_exprs).first()

    def log_posterior_sql(name: str) -> str:
        background_hits, background_size = (
            ("in_others", other_word_count) if name == weight_cols[0] else ("0", 0)
        )
        word_rate = f"(greatest({name}_total - {name}, 0) + {background_hits}) / {token_totals[f'{name}_total'] + background_size + 1}D"
        log_prior = f"ln({priors[f'{name}_total'] + 1}D)"
        return f"{log_prior} + sum(ln({word_rate} + overall / {token_totals.overall})) AS {name}"

    scores = lookup_join(
        tokens, tokens.groupBy("word").agg(*agg_exprs), "word"
    ).groupBy("order_id")
    # Complaints with no words have null scores and stay in theme 0.
    scores = (
        scores.agg(*(F.expr(log_posterior_sql(name)) for name in weight_cols))
        .fillna(0, weight_cols[:1])
        .fillna(float("-inf"), weight_cols)
    )
    odds = scores.selectExpr(
        "order_id",
        *(
            f"exp({name} - greatest({', '.join(weight_cols)})) AS {name}"
            for name in weight_cols
        ),
    )
    return odds.selectExpr(
        "order_id",
        *(
            f"round({name} / ({' + '.join(weight_cols)}), 12) AS {name}"
            for name in weight_cols
        ),
    )


def _label_themes(tokens: DataFrame, memberships: DataFrame) -> DataFrame:
    """Label each theme with its top words, ranked by weighted count inside the theme minus the count outside it."""
    word_scores = tokens.join(memberships.filter("theme_no > 0"), "order_id").groupBy(
        "theme_no", "word"
    )
    word_scores = word_scores.agg(F.expr("round(sum(2 * part - 1), 6) AS lead"))
    ranked = word_scores.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY theme_no ORDER BY lead DESC, word) AS place",
    )
    label_sql = "array_join(sort_array(collect_list(struct(place, word))).word, ', ') AS theme_words"
    top_words = ranked.filter(f"place <= {WORDS_IN_LABEL} AND (place = 1 OR lead > 0)")
    return top_words.groupBy("theme_no").agg(F.expr(label_sql))
