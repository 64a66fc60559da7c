"""Spark SQL definitions of the eleven views over the published tables, for registration in a catalog.

Their columns and expressions come from the same declarations as the DataFrame plans in `plans.views`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from tillhouse.plans import notes, views
from tillhouse.plans.metrics import (
    DEFAULT_DATE_ROLE,
    MEASURES,
    BASE_AGGREGATES,
    date_formulas,
    get_input_columns,
)
from tillhouse.plans.star import (
    DIMENSION_LINKS,
    group_attributes_by_dimension,
    dimension_join_condition,
)
from tillhouse.plans.tables import DIM_GEOLOCATION, DIM_NOTES, DIM_SELLER, FACT


def view_definitions(database: str) -> dict[str, str]:
    """Return the SQL for each view, in dependency order. `database` must already be quoted."""

    def build_notes_join_sql(
        metrics_relation: str, columns: Sequence[str], track: str, entity_type: str
    ) -> str:
        return f"""SELECT {", ".join([*columns, *views.NOTE_CONTENT_COLUMNS])}
            FROM {database}.{DIM_NOTES.name} JOIN {metrics_relation} ON entity_value = {columns[0]}
            WHERE intelligence_track = '{track}' AND entity_type = '{entity_type}'"""

    def build_aggregate_sql(grouping: views.Grouping) -> str:
        keys = [
            date_formulas(DEFAULT_DATE_ROLE).get(name, name) for name in grouping.by
        ]
        columns = [f"{key} AS {name}" for key, name in zip(keys, grouping.by)]
        columns += [
            f"{MEASURES[name].value(BASE_AGGREGATES.get)} AS {name}"
            for name in grouping.measures
        ]
        return f"SELECT {', '.join(columns)} FROM {build_star_join_sql(*grouping.by, *get_input_columns(grouping.measures))} GROUP BY ALL"

    def build_dimension_sql(dimension: str, columns: Iterable[str]) -> str:
        table = f"{database}.{FACT.foreign_keys[DIMENSION_LINKS[dimension].key]}"
        if dimension != "review":
            return table
        # Reviews are already unique per order. GROUP BY lets Spark infer that and prune the join when no score is needed.
        aggregates = ", ".join(f"max({column}) AS {column}" for column in columns)
        return f"(SELECT order_id, {aggregates} FROM {table} GROUP BY order_id)"

    def build_star_join_sql(*columns: str) -> str:
        dimensions = group_attributes_by_dimension(columns)
        joins = (
            f"LEFT JOIN {build_dimension_sql(name, dimensions[name].values())} AS {name} ON {dimension_join_condition(name)}"
            for name in dimensions
        )
        dimension_columns = (
            f"{name}.{column} AS {alias}"
            for name in dimensions
            for alias, column in dimensions[name].items()
        )
        return f"(SELECT {', '.join(['line.*', *dimension_columns])} FROM {database}.{FACT.name} AS line {' '.join(joins)})"

    # Pre-aggregate order lines by address, so the geolocation lookup runs once per address instead of once per line.
    addresses_sql = build_aggregate_sql(
        views.Grouping(
            views.PERFORMANCE_MEASURES,
            (*views.LOCATION_ATTRIBUTES, DIMENSION_LINKS["customer_place"].key),
        )
    )
    geo_columns = DIMENSION_LINKS["customer_place"].attributes.values()
    locations_sql = f"""SELECT {", ".join([*views.LOCATION_ATTRIBUTES, *geo_columns, *views.PERFORMANCE_MEASURES])} FROM ({addresses_sql}) AS line
        LEFT JOIN {database}.{DIM_GEOLOCATION.name} AS customer_place ON {dimension_join_condition("customer_place")}"""
    states_sql = f"""(SELECT customer_state, {", ".join(views.STATE_AGGREGATES)}
        FROM {database}.vw_geographic_revenue GROUP BY customer_state)"""
    return {
        **{
            name: build_aggregate_sql(grouping)
            for name, grouping in views.GROUPINGS.items()
        },
        "vw_seller_performance": f"""SELECT {", ".join([*views.SELLER_ATTRIBUTES, *views.PERFORMANCE_MEASURES])}
            FROM ({build_aggregate_sql(views.Grouping(views.PERFORMANCE_MEASURES, ("seller_id",)))})
            JOIN {database}.{DIM_SELLER.name} USING (seller_id)""",
        "vw_geographic_revenue": f"""SELECT * FROM ({locations_sql})
            AS locations({", ".join(views.LOCATION + views.PERFORMANCE_MEASURES)})""",
        "vw_product_category_intelligence": build_notes_join_sql(
            f"{database}.vw_product_category_performance",
            views.CATEGORY_INTELLIGENCE_COLUMNS,
            notes.CATEGORY_TRACK,
            notes.CATEGORY_ENTITY,
        ),
        "vw_geographic_intelligence": build_notes_join_sql(
            states_sql,
            views.STATE_INTELLIGENCE_COLUMNS,
            notes.LOGISTICS_TRACK,
            notes.STATE_ENTITY,
        ),
        "vw_delivery_intelligence": f"""SELECT {", ".join(views.DELIVERY_NOTE_COLUMNS)}
            FROM {database}.{DIM_NOTES.name} WHERE intelligence_track = '{notes.DELIVERY_TRACK}'""",
    }
