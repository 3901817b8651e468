from pyspark.sql import functions as F

from scorelake.plans import models


def test_label_model_beats_majority_baseline(spark, sf01):
    predictions = models.label_from_score_model(spark, sf01).cache()
    summary = models.held_out_accuracy(predictions).collect()[0]
    assert summary["rows"] > 100
    assert summary["accuracy"] >= summary["baseline"]
    # Every silver row is scored, labelled or not.
    silver = models.silver_rows(spark, sf01).count()
    assert predictions.count() == silver
    assert predictions.where(F.col("predicted_label").isNull()).count() == 0


def test_label_model_learns_a_clean_rule(spark):
    # Made-up silver rows: the label is fully decided by the score band.
    rows = []
    for i in range(600):
        score = (i * 7) % 100 + 0.5
        label = "baik" if score >= 70 else "sedang" if score >= 40 else "kurang"
        rows.append(("p", "d", str(i), "n", f"A.1 x", "A.1", label, str(score), "1.0"))
    silver = spark.createDataFrame(rows, "provinsi string, kabupaten_kota string, npsn string, "
                                   "nama_satuan_pendidikan string, indikator string, kode_indikator string, "
                                   "label_capaian string, nilai_capaian string, perubahan_capaian string")
    silver = silver.withColumn("jenis_satuan_pendidikan", F.lit("SD"))
    frame = models.model_frame(silver)
    summary = models.held_out_accuracy(models.predict_labels(frame, models.fit_label_model(frame))).collect()[0]
    assert summary["accuracy"] > 0.95


def test_training_rows_are_built_once(spark):
    # Made-up silver rows, counted whenever they are computed.
    built = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    rows = [("baik" if i % 3 else "kurang", f"A.{i % 2}", str(i % 100)) for i in range(200)]
    silver = spark.createDataFrame(rows, "label_capaian string, kode_indikator string, nilai_capaian string")
    silver = silver.withColumns({c: F.lit("x") for c in models.DEFAULT_PROFILE.text_columns if c not in silver.columns})
    models.fit_label_model(models.model_frame(silver.mapInArrow(counted, silver.schema)))
    assert built.value == len(rows)
