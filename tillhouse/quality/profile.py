"""Pre-load data profiling of the raw exports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from tillhouse.operators.ranking import sort_order
from tillhouse.quality import raw_checks, raw_figures
from tillhouse.quality.reports import report_name, text_table
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import RAW_SCHEMAS
from tillhouse.sources.store import Transaction

SECTIONS: dict[str, Callable[[Exports], DataFrame]] = {
    "profile_columns": raw_checks.table_profiles,
    "profile_unreadable_values": raw_checks.unreadable_values,
    "profile_sample_rows": raw_checks.sample_rows,
    "profile_duplicate_keys": raw_checks.duplicate_keys,
    "profile_orphan_keys": raw_checks.orphan_keys,
    "profile_date_ranges": raw_checks.order_date_ranges,
    "profile_date_quality": raw_checks.order_date_quality,
    "profile_headline_figures": raw_figures.headline_figures,
    "profile_distributions": raw_checks.distributions,
    "profile_revenue_by_state": raw_figures.revenue_by_state,
    "profile_revenue_by_category": raw_figures.revenue_by_category,
}

_VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def profile_exports(txn: Transaction, exports: Exports) -> str:
    """Verify that all nine exports exist, run every profile section, and return the report path."""
    exports.verify(RAW_SCHEMAS)
    return write_sections(txn, exports, list(SECTIONS))


def write_sections(txn: Transaction, exports: Exports, sections: Sequence[str]) -> str:
    """Write each profile section to a table of the same name, and export it in full as TSV.

    Section size can grow with data cardinality, so Spark writes the files. The report file is an index of them.
    """
    warehouse = txn.warehouse
    report_basename = report_name("profile")

    def write_section(section: str) -> tuple:
        row_count = txn.write(section, SECTIONS[section](exports))["rows"]
        section_df = txn.read(section)
        output_dir = warehouse.folder.path(f"{report_basename}/{section}")
        string_casts = (
            f"string({column}) AS {column}" for column in section_df.columns
        )
        output_df = section_df.orderBy(
            *_report_sort_order(section_df.columns)
        ).selectExpr(*string_casts)
        output_df.write.options(**_VERBATIM_CSV_OPTIONS).csv(
            output_dir, sep="\t", header=True
        )
        return section, row_count, output_dir

    index_lines = text_table(
        ["section", "rows", "folder"],
        map_concurrently(txn.spark, write_section, sections),
    )
    text = "\n".join([f"# Profile of {exports.folder.location}", *index_lines, ""])
    return warehouse.folder.create_text(f"{report_basename}.txt", text)


def _report_sort_order(columns: list[str]) -> list[Column]:
    """Return sort keys: descending revenue if present, otherwise the first column and then descending row count."""
    if "total_revenue" in columns:
        return sort_order(["total_revenue"], columns[:1])
    return [
        *sort_order([], columns[:1]),
        *sort_order(["row_count"] if "row_count" in columns else [], columns[1:2]),
    ]
