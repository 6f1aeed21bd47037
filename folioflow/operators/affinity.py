"""What clients hold together, and what they may want next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.operators.ordering import with_position
from folioflow.session import ensure_checkpoint_dir
from folioflow.sources.sinks import stored

# Assets of one client that are paired in one task.
_PAIRED_AT_ONCE = 500
# Assets whose factors are sent to every task when clients are scored: 100,000 take 10 MB.
MAX_ASSETS = 100_000


def asset_pairs(snapshot: DataFrame, min_clients: int = 10) -> DataFrame:
    """Pairs of assets that at least ``min_clients`` clients hold together, and their share of all clients.

    An asset with fewer holders can't be in such a pair, so it is dropped before pairing.  The
    assets of a client who holds very many are dealt into parts, which are paired in several tasks.
    """
    held = snapshot.where(F.col("asset").isNotNull()).select("client_id", "asset").distinct()
    n_clients = held.agg(F.count_distinct("client_id")).scalar()
    common = held.groupBy("asset").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_clients).select("asset")
    kept = held.join(common, "asset")
    parts = kept.groupBy("client_id").agg(F.ceil(F.count(F.lit(1)) / _PAIRED_AT_ONCE).cast("int").alias("_parts"))
    dealt = kept.join(parts, "client_id")
    first = dealt.select("client_id", F.col("asset").alias("asset_a"), F.pmod(F.xxhash64("asset"), F.col("_parts")).cast("int").alias("_part"))
    second = dealt.select("client_id", F.col("asset").alias("asset_b"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    pairs = first.join(second, ["client_id", "_part"]).where("asset_a < asset_b")
    counted = pairs.groupBy("asset_a", "asset_b").agg(F.count(F.lit(1)).alias("n_clients")).where(F.col("n_clients") >= min_clients)
    return counted.withColumn("support_pct", F.lit(100.0) * F.col("n_clients") / n_clients)


def asset_recommendations(holdings: DataFrame, k: int = 5, rank: int = 16, seed: int = 7) -> DataFrame:
    """The ``k`` assets that each client never held but most likely wants: ``rank`` 1 to k, ``asset``, ``score``.

    The matrix of clients and assets is factorised (alternating least squares on implicit
    preferences), where holding an asset on many dates counts as a stronger preference.  A
    client who has held nearly everything gets fewer rows, and an empty history gives none.
    """
    spark = holdings.sparkSession
    ensure_checkpoint_dir(spark)
    dates = holdings.where(F.col("asset").isNotNull()).groupBy("client_id", "asset").agg(F.count_distinct("snapshot_date").alias("_dates"))
    held = stored(dates, "held-assets")  # read by the numbering of clients and of assets, and by the fit
    # Factorisation needs small integers in place of ids and names.
    clients = with_position(held.select("client_id").distinct(), [F.col("client_id")], "user")
    assets = with_position(held.select("asset").distinct(), [F.col("asset")], "item")
    numbered = held.join(clients, "client_id").join(assets, "asset").select(
        F.col("user").cast("int"), (F.col("item") - 1).cast("int").alias("item"), F.log1p("_dates").alias("strength")
    ).checkpoint()
    names = [r["asset"] for r in assets.orderBy("item").limit(MAX_ASSETS + 1).collect()]
    if len(names) > MAX_ASSETS:
        raise ValueError(f"more than {MAX_ASSETS} assets: their factors are too many for every task")
    schema = "client_id long, rank int, asset string, score double"
    if not names:
        return spark.createDataFrame([], schema)
    blocks = max(10, int(spark.conf.get("spark.sql.shuffle.partitions")))
    als = ALS(
        userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=rank, alpha=10.0, regParam=0.1,
        maxIter=10, seed=seed, numUserBlocks=blocks, numItemBlocks=10,
    )
    model = als.fit(numbered)
    factors = np.zeros((len(names), rank), np.float32)
    for row in model.itemFactors.collect():
        factors[row["id"]] = row["features"]
    shared = spark.sparkContext.broadcast((names, factors))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, factors = shared.value
        for batch in batches:
            rows = []
            for client_id, features, owned in zip(*(batch.column(c).to_pylist() for c in ("client_id", "features", "owned")), strict=True):
                scores = factors @ np.array(features, np.float32)
                scores[owned] = -np.inf
                order = np.argsort(-scores, kind="stable")[: min(k, len(names) - len(owned))]
                rows += [(client_id, i + 1, names[at], float(scores[at])) for i, at in enumerate(order.tolist())]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["client_id", "rank", "asset", "score"])

    owned = numbered.groupBy("user").agg(F.collect_list("item").alias("owned"))
    users = model.userFactors.select(F.col("id").alias("user"), "features").join(owned, "user").join(clients, "user")
    return users.select("client_id", "features", "owned").mapInArrow(best, schema)
