"""The full star schema: five dimensions, the sales fact table and four quarantine tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starloom.execution import run_concurrently, create_local_df, union_all
from starloom.operators.constraints import TableSpec
from starloom.plans import schema
from starloom.plans.dimensions import (
    find_days_without_sales,
    build_uncategorised_products,
)
from starloom.plans.sales import build_dimensions, build_sales_tables
from starloom.sources.shop import Shop


@dataclass(frozen=True)
class StarSchema:
    """The ten warehouse tables in three groups, keyed by name. Groups and tables are in load order."""

    dimensions: dict[str, DataFrame]
    fact: dict[str, DataFrame]
    inconsistencies: dict[str, DataFrame]

    @property
    def groups(self) -> dict[str, dict[str, DataFrame]]:
        return {
            "dimensions": self.dimensions,
            "fact": self.fact,
            "inconsistencies": self.inconsistencies,
        }

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {**self.dimensions, **self.fact, **self.inconsistencies}


def select_declared_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select only the columns declared in ``spec``, dropping natural keys and extra source columns."""
    return df.selectExpr(*spec.column_names)


def build_sales_core(shop: Shop) -> dict[str, DataFrame]:
    """Build the five dimensions and three sales tables with consistent surrogate keys, and return them by name."""
    shop = shop.packed()
    keyed_dimensions = build_dimensions(shop)
    dimensions = {
        spec.name: select_declared_columns(table, spec)
        for spec, table in zip(schema.DIMENSIONS, keyed_dimensions)
    }
    return {**dimensions, **build_sales_tables(shop, keyed_dimensions)}


def build_star(shop: Shop) -> StarSchema:
    """Validate the natural keys and build all ten tables.

    Surrogate keys are assigned eagerly. The returned tables scan the materialized results, so repeated
    reads do not recompute any join or sort.
    """
    tables, days_without_sales, uncategorised_products = run_concurrently(
        shop.orders.sparkSession,
        [
            lambda: build_sales_core(shop),
            lambda: select_declared_columns(
                find_days_without_sales(shop.orders), schema.DATES_WITHOUT_SALES
            ),
            lambda: select_declared_columns(
                build_uncategorised_products(shop.packed().products),
                schema.PRODUCTS_WITHOUT_NAME,
            ),
        ],
    )
    tables |= {
        schema.DATES_WITHOUT_SALES.name: days_without_sales,
        schema.PRODUCTS_WITHOUT_NAME.name: uncategorised_products,
    }
    return StarSchema(
        *(
            {spec.name: tables[spec.name] for spec in group}
            for group in schema.TABLE_GROUPS.values()
        )
    )


def summarize_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``row_count`` and the min, max and sum of the ids in its first column."""
    ids = union_all(
        table.select(lit(name).alias("table_name"), table[0].alias("id"))
        for name, table in tables.items()
    )
    placeholder_rows = create_local_df(
        ids.sparkSession,
        [(name, None) for name in tables],
        "table_name string, id bigint",
    )
    return (
        ids.unionByName(placeholder_rows)
        .groupBy("table_name")
        .agg(
            expr("count(*) - 1 AS row_count"),
            expr("min(id) AS min_id"),
            expr("max(id) AS max_id"),
            expr("sum(CAST(id AS decimal(38,0))) AS id_sum"),
        )
    )
