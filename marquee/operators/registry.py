"""Model persistence and the run registry (runs, metrics, parameters).

A fitted model is stored as one Parquet table per part under its run folder, so serving reloads
it without refitting. The registry is three append-only tables keyed by kind and job id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.recommend import ContentModel

MODEL_PARTS = ("vocabulary", "index", "titles")


def model_paths(root: str, kind: str, job_id: str) -> dict[str, str]:
    base = f"{root.rstrip('/')}/models/{kind}/{job_id}"
    return {"root_path": base, "model_path": f"{base}/index", "vectorizer_path": f"{base}/vocabulary",
            "scaler_path": f"{base}/scaler" if kind == "series" else None, "titles_path": f"{base}/titles"}


def save_model(spark: SparkSession, model: ContentModel, root: str, job_id: str) -> dict[str, str]:
    """Write vocabulary, index vectors, title metadata and (series) scaler statistics of a run."""
    paths = model_paths(root, model.kind, job_id)
    model.vocabulary.write.mode("errorifexists").parquet(paths["vectorizer_path"])
    model.index.write.mode("errorifexists").parquet(paths["model_path"])
    model.titles.write.mode("errorifexists").parquet(paths["titles_path"])
    if model.kind == "series":
        rows = [(c, float(m), float(s)) for c, (m, s) in model.scaler.items()]
        spark.createDataFrame(rows, "column string, mean double, std double").coalesce(1) \
             .write.mode("errorifexists").parquet(paths["scaler_path"])
    return paths


def load_model(spark: SparkSession, root_path: str, kind: str) -> ContentModel:
    """Reload a saved model from its run folder; nothing is refitted."""
    base = root_path.rstrip("/")
    vocab = spark.read.parquet(f"{base}/vocabulary")
    index = spark.read.parquet(f"{base}/index")
    titles = spark.read.parquet(f"{base}/titles")
    scaler = {}
    if kind == "series":
        scaler = {r["column"]: (r["mean"], r["std"]) for r in spark.read.parquet(f"{base}/scaler").collect()}
    return ContentModel(kind, vocab, index, titles, scaler)


class Registry:
    """Append-only run, metric and parameter tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _append(self, name: str, rows: list[tuple], schema) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def create(self) -> None:
        """Start the three tables without rows."""
        for name, schema in (("runs", schemas.MODEL_RUNS), ("metrics", schemas.RUN_METRICS), ("parameters", schemas.RUN_PARAMETERS)):
            self._append(name, [], schema)

    def read(self, name: str) -> DataFrame:
        schema = {"runs": schemas.MODEL_RUNS, "metrics": schemas.RUN_METRICS, "parameters": schemas.RUN_PARAMETERS}[name]
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def log_run(self, kind: str, job_id: str, name: str, paths: dict, created_at: dt.datetime,
                metrics: dict[str, float], params: dict[str, str]) -> None:
        """One run row, one row per metric and one per parameter, all stamped with the run time."""
        self._append("runs", [(kind, job_id, name, paths["root_path"], paths["model_path"],
                               paths["vectorizer_path"], paths.get("scaler_path"), created_at)], schemas.MODEL_RUNS)
        self._append("metrics", [(kind, job_id, m, float(v), created_at) for m, v in metrics.items()],
                     schemas.RUN_METRICS)
        self._append("parameters", [(kind, job_id, p, str(v), created_at) for p, v in params.items()],
                     schemas.RUN_PARAMETERS)


def latest_model(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per kind, the run whose MAP@K was logged most recently (not the best-scoring one).

    Ties go to the greater job id, then the greater value, then the smaller model path.
    Metrics without a run are ignored; a kind without any joined row gives no row.
    """
    m = metrics.filter(F.col("metric_name") == "MAP@K").select("kind", "job_id", "metric_value", "created_at")
    r = runs.select("kind", "job_id", "model_path", "vectorizer_path", "scaler_path")
    joined = m.join(r, on=["kind", "job_id"], how="inner")
    w = Window.partitionBy("kind").orderBy(F.desc("created_at"), F.desc("job_id"), F.desc("metric_value"),
                                           F.asc("model_path"))
    top = joined.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return top.select("kind", "job_id", F.col("metric_value").alias("map_at_k"), "created_at", "model_path",
                      "vectorizer_path", "scaler_path")
