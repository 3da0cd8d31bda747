"""Catalog profile and drift between two environments.

Each comparison stacks both environments' catalog rows and groups them by name,
so a table, column or view present on one side only is seen in the same pass as
one present on both, with no join and no driver-side set arithmetic. Lists are
collected per table, bounded by that table's column count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import strip_outer_whitespace
from ..sources.catalog import CatalogSnapshot

YES, NO = "Yes", "No"


def _yes_no(flag: Column) -> Column:
    return F.when(flag, F.lit(YES)).otherwise(F.lit(NO))


def _names(items: Column, field: str = "column_name") -> Column:
    return F.transform(items, lambda x: x[field])


def table_details(snapshot: CatalogSnapshot) -> DataFrame:
    """Per environment and table: its columns and its primary-key columns, in column order."""
    cols = snapshot.columns.select("env", "table_name", "column_name", "ordinal_position")
    pk = (snapshot.primary_key_usage().select("env", "table_name", "column_name").distinct()
          .withColumn("is_pk", F.lit(True)))
    joined = cols.join(pk, ["env", "table_name", "column_name"], "left")
    grouped = joined.groupBy("env", "table_name").agg(
        F.sort_array(F.collect_list(F.struct(
            "ordinal_position", "column_name",
            F.coalesce("is_pk", F.lit(False)).alias("is_pk")))).alias("_items"))
    return grouped.select(
        "env", "table_name",
        _names(F.filter("_items", lambda x: x["is_pk"])).alias("primary_keys"),
        _names(F.col("_items")).alias("columns"))


def primary_keys(snapshot: CatalogSnapshot) -> DataFrame:
    """Per environment and table: primary-key columns in key order; empty when keyless."""
    tables = snapshot.columns.select("env", "table_name").distinct()
    keys = snapshot.primary_key_usage().groupBy("env", "table_name").agg(
        F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name"))).alias("_k"))
    return tables.join(keys, ["env", "table_name"], "left").select(
        "env", "table_name",
        F.coalesce(_names(F.col("_k")), F.array().cast("array<string>")).alias("pk_cols"))


def _presence(df: DataFrame, name: str, left: str, right: str) -> DataFrame:
    """Per name: whether it has rows in the left and in the right environment."""
    return (df.filter(F.col("env").isin(left, right))
              .groupBy(name)
              .agg(F.max(F.col("env") == left).alias("_in_left"),
                   F.max(F.col("env") == right).alias("_in_right")))


def table_drift(snapshot: CatalogSnapshot, left: str = "uat", right: str = "prod") -> DataFrame:
    """Tables present in one environment only, with a Yes/No flag per side."""
    flags = _presence(snapshot.columns.select("env", "table_name"), "table_name", left, right)
    return (flags.filter(F.col("_in_left") != F.col("_in_right"))
                 .select("table_name", _yes_no(F.col("_in_left")).alias(f"present_in_{left}"),
                         _yes_no(F.col("_in_right")).alias(f"present_in_{right}")))


def table_pairs(snapshot: CatalogSnapshot, left: str = "uat", right: str = "prod") -> DataFrame:
    """For tables in both environments: column names and key columns on each side.

    ``cols_only_in_*`` hold names on one side only, ``*_primary_keys`` the distinct
    key columns; all lists sorted ascending and empty when there are none.
    """
    per_col = _presence(snapshot.columns.select("env", "table_name", "column_name"),
                        ["table_name", "column_name"], left, right)
    l_only = F.col("_in_left") & ~F.col("_in_right")
    r_only = F.col("_in_right") & ~F.col("_in_left")
    tables = (per_col.groupBy("table_name")
                     .agg(F.max("_in_left").alias("_tl"), F.max("_in_right").alias("_tr"),
                          F.sort_array(F.collect_list(F.when(l_only, F.col("column_name"))))
                           .alias(f"cols_only_in_{left}"),
                          F.sort_array(F.collect_list(F.when(r_only, F.col("column_name"))))
                           .alias(f"cols_only_in_{right}"))
                     .filter(F.col("_tl") & F.col("_tr")).drop("_tl", "_tr"))
    pk = snapshot.primary_key_usage().filter(F.col("env").isin(left, right))
    keys = pk.groupBy("table_name").agg(
        F.sort_array(F.collect_set(F.when(F.col("env") == left, F.col("column_name"))))
         .alias(f"{left}_primary_keys"),
        F.sort_array(F.collect_set(F.when(F.col("env") == right, F.col("column_name"))))
         .alias(f"{right}_primary_keys"))
    empty = F.array().cast("array<string>")
    return tables.join(keys, "table_name", "left").select(
        "table_name", f"cols_only_in_{left}", f"cols_only_in_{right}",
        F.coalesce(f"{left}_primary_keys", empty).alias(f"{left}_primary_keys"),
        F.coalesce(f"{right}_primary_keys", empty).alias(f"{right}_primary_keys"))


def column_drift(snapshot: CatalogSnapshot, left: str = "uat", right: str = "prod") -> DataFrame:
    """Shared tables whose column-name sets differ; names compare exactly."""
    pairs = table_pairs(snapshot, left, right)
    return (pairs.filter((F.size(f"cols_only_in_{left}") > 0) | (F.size(f"cols_only_in_{right}") > 0))
                 .select("table_name", f"cols_only_in_{left}", f"cols_only_in_{right}"))


def key_drift(snapshot: CatalogSnapshot, left: str = "uat", right: str = "prod") -> DataFrame:
    """Shared tables whose primary-key column sets differ (key order is ignored)."""
    pairs = table_pairs(snapshot, left, right)
    return (pairs.filter(F.col(f"{left}_primary_keys") != F.col(f"{right}_primary_keys"))
                 .select("table_name", f"{left}_primary_keys", f"{right}_primary_keys"))


def schema_drift(snapshot: CatalogSnapshot, left: str = "uat", right: str = "prod") -> DataFrame:
    """Shared tables whose column sets or key sets differ, with all four lists."""
    pairs = table_pairs(snapshot, left, right)
    return pairs.filter((F.size(f"cols_only_in_{left}") > 0)
                        | (F.size(f"cols_only_in_{right}") > 0)
                        | (F.col(f"{left}_primary_keys") != F.col(f"{right}_primary_keys")))


def column_type_drift(snapshot: CatalogSnapshot, left: str = "uat", right: str = "prod") -> DataFrame:
    """Columns present in both environments whose declared data type differs."""
    per_col = (snapshot.columns.filter(F.col("env").isin(left, right))
               .groupBy("table_name", "column_name")
               .agg(F.max(F.when(F.col("env") == left, F.col("data_type"))).alias(f"{left}_type"),
                    F.max(F.when(F.col("env") == right, F.col("data_type"))).alias(f"{right}_type")))
    return per_col.filter(F.col(f"{left}_type") != F.col(f"{right}_type"))


def view_presence(snapshot: CatalogSnapshot, left: str = "uat", right: str = "prod") -> DataFrame:
    """View names present in one environment only, with a Yes/No flag per side."""
    flags = _presence(snapshot.views.select("env", "table_name"), "table_name", left, right)
    return (flags.filter(F.col("_in_left") != F.col("_in_right"))
                 .select(F.col("table_name").alias("view_name"),
                         _yes_no(F.col("_in_left")).alias(f"present_in_{left}"),
                         _yes_no(F.col("_in_right")).alias(f"present_in_{right}")))


def view_definition_drift(snapshot: CatalogSnapshot, left: str = "uat",
                          right: str = "prod") -> DataFrame:
    """Views missing on one side or whose definitions differ after stripping outer white space.

    Letter case and inner white space matter. ``status`` is ``missing_in_<env>`` or
    ``changed``; the stripped texts are NULL on the side where the view is missing.
    """
    env = F.col("env")
    text = strip_outer_whitespace("view_definition")
    per_view = (snapshot.views.filter(env.isin(left, right))
                .groupBy("table_name")
                .agg(F.max(env == left).alias("_l"), F.max(env == right).alias("_r"),
                     F.max(F.when(env == left, text)).alias(f"{left}_definition"),
                     F.max(F.when(env == right, text)).alias(f"{right}_definition")))
    l_def, r_def = F.col(f"{left}_definition"), F.col(f"{right}_definition")
    status = (F.when(~F.col("_r"), F.lit(f"missing_in_{right}"))
               .when(~F.col("_l"), F.lit(f"missing_in_{left}"))
               .when(~l_def.eqNullSafe(r_def), F.lit("changed")))
    return (per_view.select(F.col("table_name").alias("view_name"), status.alias("status"),
                            l_def, r_def)
                    .filter(F.col("status").isNotNull()))
