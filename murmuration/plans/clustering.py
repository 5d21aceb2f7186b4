"""Entry points and batch jobs for k-means clustering of 4-d points.

A run folder written by ``run_kmeans`` holds:

* top-level part files: the run's parameters as ``key=value`` lines;
* ``centers/iter_<i>``: the centres after round i as ``id,w,x,y,z`` lines,
  round 0 being the starting centres in the caller's order;
* ``meta/convergence``: the six-line ``key=value`` convergence summary;
* ``assignments/final``: every valid point with its final centre, when the
  output mode is ``assignments`` (any letter case).

Every round folder is committed by Spark's writer with a ``_SUCCESS`` marker,
so ``resume_kmeans`` can tell a finished round from a partly written one.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from murmuration.operators import engagement, kmeans_init, outliers
from murmuration.operators import kmeans as km
from murmuration.schemas import POINT_COLUMNS, POINTS
from murmuration.session import scratch_path
from murmuration.sources import fs, tables
from murmuration.sources import text as text_src
from murmuration.sources.sinks import write_csv, write_tsv

MAX_ROUNDS = 20
THRESHOLD = 1.0
FITS_AT_ONCE = 6


# --- queries over the points and centers tables ------------------------------

def _seeds(spark: SparkSession, data_dir: str) -> list[km.Center]:
    return km.collect_seeds(tables.centers(spark, data_dir))


def _fit(spark: SparkSession, data_dir: str, max_rounds=MAX_ROUNDS, threshold=THRESHOLD):
    points = tables.points(spark, data_dir)
    return points, km.kmeans_fit(points, _seeds(spark, data_dir), max_rounds, threshold)


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid point labelled with its nearest starting centre."""
    return km.label_points(tables.points(spark, data_dir), _seeds(spark, data_dir))


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Lloyd round from the starting centres (empty centres vanish)."""
    valid = km.valid_points(tables.points(spark, data_dir))
    return km.step_sums(valid, _seeds(spark, data_dir), POINT_COLUMNS)


def center_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far one Lloyd round moves the starting centres."""
    seeds = _seeds(spark, data_dir)
    new = km.lloyd_round(km.valid_points(tables.points(spark, data_dir)), seeds, POINT_COLUMNS)
    largest, unchanged = km.shift(seeds, new)
    return spark.createDataFrame([(float(largest), unchanged)], "max_shift double, unchanged boolean")


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centres of Lloyd k-means from the starting centres."""
    _, fit = _fit(spark, data_dir)
    return km.centers_frame(spark, fit.final, fit.cols)


def kmeans_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres after every round, round 0 being the starting centres."""
    _, fit = _fit(spark, data_dir)
    return km.history_frame(spark, fit)


def kmeans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convergence summary of the fit."""
    _, fit = _fit(spark, data_dir)
    return km.report_frame(spark, fit)


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point with its nearest final centre and its coordinates."""
    points, fit = _fit(spark, data_dir)
    return km.assignments(points, fit)


def kmeans_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and summed squared distance per final centre."""
    points, fit = _fit(spark, data_dir)
    return km.cluster_stats(points, fit)


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total squared distance of the valid points to their final centres."""
    points, fit = _fit(spark, data_dir)
    return km.cost(points, fit)


def kmeans_run(spark: SparkSession, data_dir: str, output_mode: str = "centers") -> DataFrame:
    """Run the clustering job into a fresh folder and return its final centres."""
    out = scratch_path(spark, "kmeans-run")
    fit = run_kmeans(tables.points(spark, data_dir), tables.centers(spark, data_dir), out,
                     MAX_ROUNDS, THRESHOLD, output_mode)
    return km.centers_frame(spark, fit.final, fit.cols)


def kmeans_resume(spark: SparkSession, data_dir: str, stopped_after: int = 2) -> DataFrame:
    """A run stopped after ``stopped_after`` rounds, then resumed from its
    folder: returns every round's centres as read back from the folder."""
    out = scratch_path(spark, "kmeans-resume")
    run_kmeans(tables.points(spark, data_dir), tables.centers(spark, data_dir), out,
               MAX_ROUNDS, THRESHOLD, stop_after=stopped_after)
    resume_kmeans(tables.points(spark, data_dir), out)
    return read_rounds(spark, out)


def kmeans_from_text(spark: SparkSession, data_dir: str,
                     center_file: str = "centers_comma.txt") -> DataFrame:
    """k-means from raw point lines and a starting-centre file as delivered."""
    points = text_src.parse_points(tables.read_table(spark, data_dir, "point_lines"))
    seeds = text_src.parse_centers(tables.read_table(spark, data_dir, "center_lines"), center_file)
    out = scratch_path(spark, "kmeans-text")
    fit = run_kmeans(points, seeds, out, MAX_ROUNDS, THRESHOLD)
    return km.centers_frame(spark, fit.final, fit.cols)


def kmeans_run_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled points that a run in assignments mode leaves in its folder."""
    out = scratch_path(spark, "kmeans-assignments")
    run_kmeans(tables.points(spark, data_dir), tables.centers(spark, data_dir), out, output_mode="assignments")
    schema = StructType([*POINTS.fields, StructField("cluster_id", StringType()),
                         *[StructField(f"center_{c}", DoubleType()) for c in POINT_COLUMNS]])
    return text_src.read_table_file(spark, f"{out}/assignments/final", schema, sep="\t")


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost that remains with the first 1, 2, 3, ... starting centres, to
    choose the number of clusters by."""
    seeds = _seeds(spark, data_dir)
    points = km.valid_points(tables.points(spark, data_dir)).persist()

    def fitted(k: int) -> tuple:
        fit = km.kmeans_continue(km.new_fit(seeds[:k], MAX_ROUNDS, THRESHOLD), points)
        return k, len(fit.final), fit.rounds_run, fit.converged, km.cost(points, fit).first()["cost"]

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:  # the rounds of a fit are short jobs
        rows = list(pool.map(fitted, range(1, len(seeds) + 1)))
    points.unpersist()
    return spark.createDataFrame(rows, "k int, clusters int, rounds_run int, converged boolean, cost double")


def run_kmeans_files(spark: SparkSession, point_files: str, center_file: str, out: str,
                     max_rounds: int = MAX_ROUNDS, threshold: float = THRESHOLD,
                     output_mode: str = "centers") -> km.KMeansFit:
    """``run_kmeans`` on text files: ``w,x,y,z`` lines, and starting centres as
    ``id,w,x,y,z`` lines. Nothing is written if the centre file is unreadable."""
    points = text_src.parse_points(text_src.read_lines(spark, point_files))
    seeds = text_src.parse_centers(text_src.read_lines(spark, center_file))
    return run_kmeans(points, seeds, out, max_rounds, threshold, output_mode)


# --- the run folder -------------------------------------------------------------

def _round_path(out: str, i: int) -> str:
    return f"{out.rstrip('/')}/centers/iter_{i}"


def _write_round(spark: SparkSession, out: str, i: int, centers: Sequence[km.Center],
                 cols: Sequence[str]) -> None:
    # k rows in one file, in list order, so the file order is the tie order.
    frame = km.centers_frame(spark, centers, cols).coalesce(1)
    write_csv(frame, _round_path(out, i), mode="errorifexists")


def _format_value(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _write_key_values(spark: SparkSession, path: str, pairs: Sequence[tuple[str, object]],
                      mode: str) -> None:
    lines = [(f"{k}={_format_value(v)}",) for k, v in pairs]
    spark.createDataFrame(lines, "line string").coalesce(1).write.mode(mode).text(path)


def run_kmeans(points: DataFrame, seeds: DataFrame, out: str, max_rounds: int = MAX_ROUNDS,
               threshold: float = THRESHOLD, output_mode: str = "centers",
               cols: Sequence[str] = POINT_COLUMNS, stop_after: int | None = None) -> km.KMeansFit:
    """The clustering job: replaces ``out`` and writes every round, the
    convergence summary and, in ``assignments`` mode, the labelled points.

    Fails before writing anything when a cluster id repeats or no point is
    valid. ``stop_after`` ends the job after that many rounds without a
    summary, leaving a folder that ``resume_kmeans`` continues.
    """
    spark = points.sparkSession
    seed_list = km.collect_seeds(seeds, cols)
    if not km.valid_points(points, cols).take(1):
        raise km.NoValidPointError("no point has finite coordinates")
    _write_key_values(spark, out, [("max_rounds", max_rounds), ("threshold", threshold),
                                   ("output_mode", output_mode), ("columns", ",".join(cols))],
                      mode="overwrite")
    _write_round(spark, out, 0, seed_list, cols)
    fit = km.kmeans_fit(points, seed_list, max_rounds, threshold, cols,
                        on_round=lambda i, c: _write_round(spark, out, i, c, cols),
                        stop_after=stop_after)
    if stop_after is None or fit.finished():
        _finish(points, fit, out, output_mode)
    return fit


def _finish(points: DataFrame, fit: km.KMeansFit, out: str, output_mode: str) -> None:
    spark = points.sparkSession
    _write_key_values(spark, f"{out.rstrip('/')}/meta/convergence",
                      list(zip(("converged", "rounds_run", "max_rounds", "threshold",
                                "max_shift_last", "unchanged_streak"), km.report_values(fit))),
                      mode="overwrite")
    if output_mode.lower() == "assignments":
        write_tsv(km.assignments(points, fit), f"{out.rstrip('/')}/assignments/final")


def _read_parameters(spark: SparkSession, out: str) -> dict[str, str]:
    lines = spark.read.text(f"{out.rstrip('/')}/part-*").collect()
    return dict(r["value"].split("=", 1) for r in lines if "=" in r["value"])


def _complete_rounds(spark: SparkSession, out: str) -> list[int]:
    names = fs.child_names(spark, f"{out.rstrip('/')}/centers")
    rounds = sorted(int(n.split("_", 1)[1]) for n in names
                    if n.startswith("iter_") and n.split("_", 1)[1].isdigit())
    done = []
    for i in rounds:
        if i != len(done) or not fs.exists(spark, f"{_round_path(out, i)}/_SUCCESS"):
            break
        done.append(i)
    return done


def _read_round(spark: SparkSession, out: str, i: int, cols: Sequence[str]) -> list[km.Center]:
    lines = text_src.read_lines(spark, _round_path(out, i))
    frame = text_src.parse_centers(lines, cols=cols)
    return km.collect_seeds(frame, cols)


def resume_kmeans(points: DataFrame, out: str) -> km.KMeansFit:
    """Continue a stopped run from the last completely written round.

    Parameters come from the folder; rounds without a ``_SUCCESS`` marker
    (and any after them) are ignored and written again.
    """
    spark = points.sparkSession
    params = _read_parameters(spark, out)
    cols = tuple(params["columns"].split(","))
    max_rounds, threshold = int(params["max_rounds"]), float(params["threshold"])
    done = _complete_rounds(spark, out)
    if not done:
        raise FileNotFoundError(f"no completely written round in {out}")
    fit = km.KMeansFit(cols=cols, max_rounds=max_rounds, threshold=threshold)
    for i in done:
        centers = _read_round(spark, out, i, cols)
        if fit.history:
            largest, unchanged = km.shift(fit.history[-1], centers)
            fit.shifts.append(largest)
            fit.unchanged.append(unchanged)
        fit.history.append(centers)
    valid = km.valid_points(points, cols).select(*cols).persist()

    # A partly written round folder is replaced when its round is rerun.
    def write_replacing(i, centers):
        frame = km.centers_frame(spark, centers, cols).coalesce(1)
        write_csv(frame, _round_path(out, i), mode="overwrite")

    try:
        km.kmeans_continue(fit, valid, on_round=write_replacing)
    finally:
        valid.unpersist()
    _finish(points, fit, out, params.get("output_mode", "centers"))
    return fit


def read_rounds(spark: SparkSession, out: str) -> DataFrame:
    """Every completely written round of a run folder as ``round, cluster_id,
    w, x, y, z`` (k rows per round)."""
    cols = tuple(_read_parameters(spark, out)["columns"].split(","))
    rows = [(i, c.cluster_id, *c.coords) for i in _complete_rounds(spark, out)
            for c in _read_round(spark, out, i, cols)]
    schema = "round int, cluster_id string, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema)


def kmeans_plus_plus_fit(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Final centres of k-means from k-means|| starting centres."""
    fit = kmeans_init.kmeans_plus_plus_fit(tables.points(spark, data_dir), k, seed=seed)
    return km.centers_frame(spark, fit.final, fit.cols)


def engagement_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Members segmented by followers, following, actions and pages."""
    summary = engagement.profile_engagement_summary(tables.profiles(spark, data_dir),
                                         tables.follows(spark, data_dir),
                                         tables.activity(spark, data_dir))
    return kmeans_init.engagement_clusters(summary, k)


def point_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every point is from its fifth nearest other point."""
    return outliers.point_outliers(tables.points(spark, data_dir))
