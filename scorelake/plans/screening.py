"""Checks uploaded results against what was on record when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.numbers import parse_number
from scorelake.functions.text import clean_key
from scorelake.plans.uploads import landed_records
from scorelake.profile import BRONZE_TEXT_COLUMNS
from scorelake.sources.tables import read_bronze_rows, read_upload_lines
from scorelake.streaming.merge import KEY, prepare, row_of_each_load
from scorelake.workspace import ensure_checkpoint_dir, output_path

LEAST_PEERS = 5
DEVIATIONS = 3
PEER = ["provinsi", "kabupaten_kota", "kode_indikator"]
# Scores in sums are exact to six places.
EXACT = "decimal(18,6)"


def as_of(records: DataFrame, events: DataFrame, keys: list[str], values: dict[str, F.Column]) -> DataFrame:
    """``records`` with ``values``: window expressions over the ``events`` with equal
    ``keys`` up to and including the record's time ``at``.

    Records and events are put in one order of time, so nothing is joined by range.
    """
    both = events.withColumn("_record", F.lit(None).cast(records.select(F.struct("*").alias("r")).schema["r"].dataType)).unionByName(
        records.select(*keys, "at", F.struct("*").alias("_record")), allowMissingColumns=True)
    order = Window.partitionBy(*keys).orderBy("at", F.col("_record").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumns({name: value.over(order) for name, value in values.items()}).where("_record is not null").select("_record.*", *values)


def screen(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """``records`` (upload, text columns, arrival ``at``) with the school's result on
    record, its peers in the district, and a verdict in ``status``.

    A result is on record from its load until the school's next one. So it adds to
    the sums over its district when it comes and is taken off when it goes.
    """
    loads = row_of_each_load(prepare(bronze)).withColumnRenamed("loaded_at", "at")
    known = as_of(records, loads.select(*KEY, "at", F.struct("label_capaian", "nilai_capaian").alias("result")), KEY,
                  {"previous": F.last("result", ignorenulls=True)})
    by_load = Window.partitionBy(*KEY).orderBy("at")
    score = parse_number("nilai_capaian").cast(EXACT)
    held = loads.withColumns({"score": score, "until": F.lead("at").over(by_load)}).where("score is not null")
    changes = (held.select(*PEER, "score", F.explode(F.array(F.struct("at", F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))).alias("e"))
               .select(*PEER, "score", "e.*").where("at is not null").groupBy(*PEER, "at")
               .agg(F.sum("sign").alias("n"), F.sum(F.col("score") * F.col("sign")).cast("decimal(28,6)").alias("total"),
                    F.sum((F.col("score") * F.col("score") * F.col("sign")).cast("decimal(38,12)")).alias("squares")))
    district = known.withColumns({name: clean_key(name) for name in PEER[:2]})
    found = as_of(district, changes, PEER, {"peers": F.sum("n"), "peer_total": F.sum("total"), "peer_squares": F.sum("squares")})
    matched = F.col("kode_indikator").isNotNull()
    peers = F.when(matched, F.coalesce("peers", F.lit(0))).otherwise(0).cast("bigint")
    mean = F.when(peers > 0, F.col("peer_total").cast("double") / peers)
    # n times the sum of squares, less the square of the sum: 0 if all scores are equal.
    spread = (peers.cast("decimal(12)") * F.col("peer_squares").cast("decimal(26,12)")).cast("double") - F.pow(F.col("peer_total").cast("double"), 2)
    own = parse_number("nilai_capaian")
    deviation = F.sqrt(F.greatest(spread, F.lit(0.0))) / peers
    equal = spread <= 1e-9 * F.pow(F.col("peer_total").cast("double"), 2) / F.greatest(peers, F.lit(1))
    status = (F.when(own.isNull(), "unreadable").when((peers < LEAST_PEERS) | equal, "unchecked")
              .when(F.abs(own - mean) > DEVIATIONS * deviation, "implausible").otherwise("plausible"))
    complete = F.col("npsn").isNotNull() & matched
    return found.withColumns({"score": own, "previous_label": F.when(complete, F.col("previous.label_capaian")),
                              "previous_nilai": F.when(complete, F.col("previous.nilai_capaian")), "peers": peers, "peer_mean": mean, "status": status})


def screen_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which uploaded results are implausible? They are held back in a table of
    their own; all others go to bronze. Both tables have a folder per upload, so
    screening an upload again replaces its rows."""
    ensure_checkpoint_dir(spark)
    lines = read_upload_lines(spark, base_dir)
    arrivals = lines.groupBy("upload_id").agg(F.max("received_at").alias("at"))
    records = landed_records(lines).join(arrivals, "upload_id").withColumn("delivered", F.struct("provinsi", "kabupaten_kota"))
    path = output_path(spark, "bronze", "screening", "results")
    screened = screen(records.select("upload_id", "line_no", *BRONZE_TEXT_COLUMNS, "delivered", "at"), read_bronze_rows(spark, base_dir)).checkpoint()
    for name, chosen in (("held_back", F.col("status") == "implausible"), ("accepted", F.col("status") != "implausible")):
        rows = screened.where(chosen).withColumns({c: F.col(f"delivered.{c}") for c in PEER[:2]})
        (rows.select("upload_id", "line_no", *BRONZE_TEXT_COLUMNS, F.col("at").alias("loaded_at")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("upload_id").parquet(f"{path}/{name}"))
    return screened.select("upload_id", "line_no", "npsn", "kode_indikator", "score", "previous_label", "previous_nilai", "peers", "peer_mean", "status")
