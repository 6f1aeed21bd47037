"""Audits of a curation run: the row funnel and the reject report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow.operators.cleaning import each_text_together, with_typing
from folioflow.operators.enrich import broadcast_if_small, catalog_keys
from folioflow.operators.quality import replicate
from folioflow.plans.curation import Curation
from folioflow.rules import RAW_COLUMNS

FUNNEL_STAGES = (
    "raw",
    "complete",
    "long_client_id",
    "distinct",
    "typed",
    "with_asset",
    "with_risk",
    "with_segment",
)


def _code_counts(c: Curation) -> tuple[DataFrame, DataFrame, DataFrame]:
    keyed = catalog_keys(c._catalogs)
    counts = []
    for df, key, name in (
        (keyed.assets, "asset_code", "_ma"),
        (keyed.risk_profiles, "risk_code", "_mr"),
        (keyed.segments, "segment_code", "_ms"),
    ):
        counts.append(
            df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name)).withColumnRenamed(key, f"t_{key}")
        )
    return tuple(counts)


def row_funnel(c: Curation) -> DataFrame:
    """Row counts after each curation stage, in one shuffle over the raw table.

    Raw rows are collapsed to distinct texts with their copy counts; every
    stage count follows from the groups: filters weight groups by copies, the
    joins by the number of catalog rows each code matches.
    """
    groups = each_text_together(c.raw, RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = groups.select(
        "*",
        c.complete_condition.alias("_complete"),
        (c.complete_condition & c.long_id_condition).alias("_kept"),
    )
    typed = with_typing(flagged, c.rules)
    ma, mr, ms = _code_counts(c)
    joined = (
        typed.join(broadcast_if_small(ma, c.rules.broadcast_max_rows), "t_asset_code", "left")
        .join(broadcast_if_small(mr, c.rules.broadcast_max_rows), "t_risk_code", "left")
        .join(broadcast_if_small(ms, c.rules.broadcast_max_rows), "t_segment_code", "left")
    )
    ok = F.col("_kept") & F.col("reason").isNull()
    ma_n = F.coalesce(F.col("_ma"), F.lit(0))
    mr_n = F.coalesce(F.col("_mr"), F.lit(0))
    ms_n = F.coalesce(F.col("_ms"), F.lit(0))

    def total(cond, weight):
        return F.coalesce(F.sum(F.when(cond, weight)), F.lit(0)).cast("bigint")

    counts = joined.agg(
        total(F.lit(True), F.col("_copies")).alias("raw"),
        total(F.col("_complete"), F.col("_copies")).alias("complete"),
        total(F.col("_kept"), F.col("_copies")).alias("long_client_id"),
        total(F.col("_kept"), F.lit(1)).alias("distinct"),
        total(ok, F.lit(1)).alias("typed"),
        total(ok, ma_n).alias("with_asset"),
        total(ok, ma_n * mr_n).alias("with_risk"),
        total(ok, ma_n * mr_n * ms_n).alias("with_segment"),
    )
    rows = F.array(
        *[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"), F.col(s).alias("n_rows")) for i, s in enumerate(FUNNEL_STAGES)]
    )
    return counts.select(F.inline(rows))


def reject_report(c: Curation) -> DataFrame:
    """Every raw row curation removes, once, with the first rule that removed it.

    Raw rows are collapsed to distinct texts with their copy counts, which takes one shuffle;
    each group then says how many of its rows go for which reason.
    """
    groups = each_text_together(c.raw, RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    early = F.when(~c.complete_condition, F.lit("incomplete")).when(~c.long_id_condition, F.lit("short_client_id"))
    typed = with_typing(groups.withColumn("_early", early), c.rules)
    for counts, key in zip(_code_counts(c), ("asset_code", "risk_code", "segment_code"), strict=True):
        typed = typed.join(broadcast_if_small(counts, c.rules.broadcast_max_rows), f"t_{key}", "left")
    late = F.coalesce(
        F.col("reason"),
        F.when(F.col("_ma").isNull(), F.lit("unknown_asset"))
        .when(F.col("_mr").isNull(), F.lit("unknown_risk"))
        .when(F.col("_ms").isNull(), F.lit("unknown_segment")),
    )

    def removed(reason: Column, rows: Column) -> Column:
        return F.struct(reason.alias("reason"), rows.cast("bigint").alias("_rows"))

    one_by_one = F.array(removed(F.lit("duplicate"), F.col("_copies") - 1), removed(late, F.when(late.isNotNull(), 1).otherwise(0)))
    reasons = F.when(F.col("_early").isNotNull(), F.array(removed(F.col("_early"), F.col("_copies")))).otherwise(one_by_one)
    counted = typed.select(*RAW_COLUMNS, F.inline(reasons)).where("_rows > 0")
    return replicate(counted, "_rows").select(*RAW_COLUMNS, "reason")
