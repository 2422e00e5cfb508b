"""Runnable jobs: each takes a SparkSession and the folder of source tables.

A job reads the Parquet source tables it needs (``<source_dir>/<table>.parquet``)
and returns its result as a lazy DataFrame.  Jobs whose definition includes
storing a table write it under :func:`vaxpanel.session.table_path` and return
the stored table read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxpanel import session, storage
from vaxpanel.plans import analytics, landing, macro, movements, outlook, publish, quality
from vaxpanel.plans import financing as fin
from vaxpanel.plans import revisions as rev
from vaxpanel.schemas import API_TABLES, SOURCES
from vaxpanel.sources import paged_api
from vaxpanel.sources.landed import LandedTables, YearFileTables, read_landed
from vaxpanel.sources.tables import Sources


def _write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the new current version of table ``name`` and return the stored rows."""
    spark = df.sparkSession
    root = session.table_path(spark, name)
    path = storage.write_version(df, root, partition_by=partition_by)
    return spark.read.parquet(path)


def panel_of(src: Sources) -> DataFrame:
    return macro.macro_panel(src.weo_release)


def indicators_of(src: Sources, fill: str = "next") -> DataFrame:
    return macro.fiscal_indicators(panel_of(src), src.coverage, fill=fill)


# --- financing metrics ----------------------------------------------------------------

def fin_sus_comparator(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.fin_sus_comparator(Sources(spark, source_dir).financing)


def government_share_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.government_share_detail(Sources(spark, source_dir).financing)


def financing_entity_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.entity_dimension(Sources(spark, source_dir).financing)


def surviving_infants(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.surviving_infants(Sources(spark, source_dir).population)


def spend_per_infant_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return fin.spend_per_infant_detail(src.financing, src.population)


def vaccine_spent_comparator(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return fin.vaccine_spent_comparator(src.financing, src.population, src.gni_current, src.gni_constant)


def vaccine_spend_and_income(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return fin.spend_and_income(src.financing, src.population, src.gni_current, src.gni_constant)


def vaccine_spent_comparator_yearly_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return fin.vaccine_spent_comparator_yearly_dimension(src.financing, src.population)


def bop_comparator(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return fin.bop_comparator(src.financing, src.protection)


def bop_comparator_entity_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return fin.bop_comparator_entity_weighted(src.financing, src.protection)


def country_year_group_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return fin.country_year_group_sizes(src.financing, src.protection)


def gghed_gge_comparator(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return fin.gghed_gge_comparator(src.financing, src.population, src.health_finance)


def financing_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return fin.financing_ratios(src.financing, src.population, src.health_finance)


def financing_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.financing_wide(Sources(spark, source_dir).financing)


def health_indicators_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.health_indicators_wide(Sources(spark, source_dir).health_finance)


# --- macro release and indicators -------------------------------------------------------

def weo_macro_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_table(panel_of(Sources(spark, source_dir)), "macro_panel")


def weo_cells_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return macro.cells_long(Sources(spark, source_dir).weo_release)


def weo_cell_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return macro.cell_quality(Sources(spark, source_dir).weo_release)


def macro_release_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return macro.release_revisions(src.weo_release, src.replaced_values)


def primary_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return macro.primary_spend(panel_of(Sources(spark, source_dir)))


def real_spend_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return macro.real_spend_index(panel_of(Sources(spark, source_dir)))


def rebase_deflator(spark: SparkSession, source_dir: str) -> DataFrame:
    return macro.rebase_deflator(panel_of(Sources(spark, source_dir)))


def constant_usd_per_capita(spark: SparkSession, source_dir: str) -> DataFrame:
    return macro.constant_usd_per_capita(panel_of(Sources(spark, source_dir)))


def constant_usd_per_capita_in_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return macro.constant_usd_per_capita_in_country(panel_of(Sources(spark, source_dir)))


def zero_dose(spark: SparkSession, source_dir: str) -> DataFrame:
    return macro.zero_dose(Sources(spark, source_dir).coverage)


def fiscal_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_table(indicators_of(Sources(spark, source_dir)), "fiscal_indicators")


def usd_comparator(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return macro.usd_comparator(src.financing, indicators_of(src))


def usd_comparator_in_country_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    usd = macro.constant_usd_per_capita_in_country(panel_of(src))
    return macro.usd_comparator(src.financing, usd, usd_col="usd_per_capita_2024")


def fiscal_band(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return macro.fiscal_band(src.financing, indicators_of(src))


def fiscal_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return macro.fiscal_band_distribution(macro.fiscal_band(src.financing, indicators_of(src)))


# --- revisions ----------------------------------------------------------------------



def financing_latest_revision(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_table(rev.financing_latest_revision(Sources(spark, source_dir).financing), "financing_current",
                        ["YEAR"]).select(*rev.FINANCING_KEY, "NAMEWORKEN", "WHOREGIONC", "GAVI_INCOME_STATUS",
                                         "VALUE_TRANSFORMED", "UPDATED_AT", "n_versions")


def financing_snapshot_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return rev.financing_snapshot_as_of(Sources(spark, source_dir).financing)


def financing_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return rev.financing_change_log(Sources(spark, source_dir).financing)


def financing_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return rev.financing_late_rows(Sources(spark, source_dir).financing)


def income_group_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return rev.income_group_history(Sources(spark, source_dir).financing)


def revision_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    return rev.revision_heavy_hitters(Sources(spark, source_dir).financing)


def year_over_year_spend_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return rev.year_over_year_spend_change(Sources(spark, source_dir).financing)


def fin_sus_ratio_of_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    return rev.fin_sus_ratio_of_sums(Sources(spark, source_dir).financing)


# --- data quality and monitors ----------------------------------------------------------



def protection_name_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.protection_name_mismatches(src.protection, src.financing)


def bop_comparator_relaxed_names(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.bop_comparator_relaxed_names(src.financing, src.protection)


def income_group_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.income_group_changes(Sources(spark, source_dir).financing)


def missing_infant_denominators(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.missing_infant_denominators(src.financing, src.population)


def name_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.name_code_conflicts(Sources(spark, source_dir).financing)


def gni_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.gni_panel(src.gni_current, src.gni_constant)


def coverage_estimate_vs_admin(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.coverage_estimate_vs_admin(Sources(spark, source_dir).coverage)


def coverage_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.coverage_outliers(Sources(spark, source_dir).coverage)


def zero_dose_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.zero_dose_by_region(src.coverage, src.financing)


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    tables = {n: src.table(n) for n in ["financing", "population", "health_finance", "protection", "coverage"]}
    for name, df in tables.items():
        if df.isEmpty():
            raise ValueError(f"source table {name} is empty")
    summary, quarantine = quality.source_validation(tables)
    _write_table(quarantine, "quarantine", ["table_name", "rule"])
    return summary


def approx_spend_per_infant_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.approx_spend_per_infant_quantiles(src.financing, src.population)


def approx_distinct_reporting_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.approx_distinct_reporting_countries(Sources(spark, source_dir).financing)


def approx_bop_median_by_income(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.approx_bop_median_by_income(src.financing, src.protection)


def spend_rank_within_region(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.spend_rank_within_region(src.financing, src.population, src.gni_current, src.gni_constant)


def government_share_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.government_share_trend(Sources(spark, source_dir).financing)


def macro_gap_interpolation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.macro_gap_interpolation(macro.cells_long(Sources(spark, source_dir).weo_release))


# --- publication ----------------------------------------------------------------------

def _publish(spark: SparkSession, tables, name: str) -> DataFrame:
    """Write the chart series of ``tables`` as stored table ``name`` and return the stored rows."""
    series = publish.chart_series(publish.SharedFinancing(tables))
    path = publish.write_series(series, session.table_path(spark, name))
    stored = spark.read.schema(publish.SERIES_SCHEMA).json(path)
    return stored.select("metric", "level", "entity",
                         F.map_from_entries(F.array_sort(F.map_entries("series"))).alias("series"))


def publish_chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, Sources(spark, source_dir), "chart_series")


def publish_from_year_files(spark: SparkSession, folder: str, source_dir: str) -> DataFrame:
    """Publish from per-year Parquet files and income text files in ``folder``; the release is in ``source_dir``."""
    return _publish(spark, YearFileTables(spark, folder, source_dir), "chart_series_of_year_files")


def published_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish.published_completeness(
        publish.metric_comparators(publish.SharedFinancing(Sources(spark, source_dir))))


def country_metric_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish.country_metric_panel(
        publish.metric_comparators(publish.SharedFinancing(Sources(spark, source_dir))))


def risk_opportunity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return movements.risk_opportunity(src.financing, src.protection, panel_of(src))


def metric_change_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.metric_change_composition(publish.SharedFinancing(Sources(spark, source_dir)))


def metric_country_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.metric_country_influence(publish.SharedFinancing(Sources(spark, source_dir)))


def missing_cell_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.missing_cell_reasons(publish.SharedFinancing(Sources(spark, source_dir)))


def spend_against_income(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return outlook.spend_against_income(src.financing, src.population, src.health_finance, src.gni_current, src.gni_constant)


def spend_per_infant_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return outlook.spend_per_infant_drivers(src.financing, src.population)


def spending_after_income_group_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlook.spending_after_income_group_change(Sources(spark, source_dir).financing)


def vaccine_budget_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return outlook.vaccine_budget_outlook(src.financing, panel_of(src))


def metric_revision_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.metric_revision_impact(Sources(spark, source_dir))


# --- landing the paged API --------------------------------------------------------------



MANIFEST_SCHEMA = "table string, year int, fingerprint string"


def land_tables(pages: DataFrame, out_root: str) -> DataFrame:
    """Land every API table's records under ``out_root/<table>`` by YEAR; return the summary.

    Each landing appends a new load; readers take, per year, the newest load
    that has that year (:func:`vaxpanel.storage.read_latest_loads`), so years
    without records keep their earlier data.  Table-years whose counted pages
    did not change since their last landing into ``out_root`` (recorded in
    ``out_root/_manifest``) are not written again, so a restarted landing goes
    on where it stopped.
    """
    spark = pages.sparkSession
    # The counted pages feed five tables, the audit and the summary: compute them once.
    counted = session.cut_lineage(landing.api.counted_pages(pages))
    manifest_root = f"{out_root}/_manifest"
    done = _read_manifest(spark, manifest_root)
    # One small aggregate fingerprints the counted pages of every table and year.
    marks = {(r.table_name, r.year): f"{r.n}:{r.h}" for r in counted.groupBy("table_name", "year").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("run_id", "skip", "body")).alias("h")).collect()}
    for api_table, table in landing.api_table_names().items():
        new = {(table, year): mark for (name, year), mark in marks.items()
               if name == api_table and done.get((table, year)) != mark}
        if not new:
            continue
        recs = landing.landed_records(pages, api_table, counted)
        if any(known == table for known, _ in done):
            recs = _records_of_changed_years(recs, counted, api_table, [year for _, year in new])
        storage.merge_loads(spark, f"{out_root}/{table}", "YEAR")
        storage.write_loads(recs.hint("rebalance", "YEAR"), f"{out_root}/{table}", "YEAR")
        done.update(new)
        storage.write_version(spark.createDataFrame([(*key, mark) for key, mark in done.items()], MANIFEST_SCHEMA)
                              .coalesce(1), manifest_root, fmt="json")
    storage.write_version(landing.extraction_audit(pages, counted), f"{out_root}/_audit")
    return landing.landing_summary(pages, counted)


def _records_of_changed_years(recs: DataFrame, counted: DataFrame, api_table: str, years: list[int | None]) -> DataFrame:
    """All records of the years that the changed pages have records of, whichever page holds them."""
    changed = counted.where(F.col("year").isin([y for y in years if y is not None])
                            | (F.col("year").isNull() & F.lit(None in years)))
    touched = landing.landed_records(changed, api_table, changed).select("YEAR").distinct()
    return recs.join(touched.withColumnRenamed("YEAR", "_year"), F.col("YEAR").eqNullSafe(F.col("_year")), "left_semi")


def _read_manifest(spark: SparkSession, path: str) -> dict[tuple[str, int | None], str]:
    if storage.latest_version(spark, path) is None:
        return {}
    stored = storage.read_latest(spark, path, fmt="json", schema=MANIFEST_SCHEMA)
    return {(r.table, r.year): r.fingerprint for r in stored.collect()}


def land_api_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = Sources(spark, source_dir).api_pages
    return land_tables(pages, session.table_path(spark, "landed"))


EXTRACTED_YEARS = range(2018, 2026)


def extract_tables(spark: SparkSession, out_root: str, fetch: str, run_id: str, *, years: Iterable[int] = EXTRACTED_YEARS,
                   at_once: int = 8, **options: str) -> DataFrame:
    """Fetch the five tables from the paged API and store them by year under ``out_root/<table>``.

    ``fetch`` and ``options`` are those of :mod:`vaxpanel.sources.paged_api`.  Each table-year is
    fetched and stored by a Spark job of its own, ``at_once`` at a time, and marked when its
    data is complete: a run that stopped goes on with the others when called again with the
    same ``run_id``.  Years of which the source has no records keep the data they have.
    Returns how much is stored per table and year.
    """
    paged_api.register(spark)
    marks = f"{out_root}/_extracted/{run_id}"
    finished = {path.rsplit("/", 1)[-1] for path in storage.list_paths(spark, f"{marks}/*")}
    for table, _ in API_TABLES.values():
        storage.merge_loads(spark, f"{out_root}/{table}", "YEAR")

    def extract(table: str, year: int) -> None:
        requests = spark.read.format("paged_api").options(
            tables=table, years=str(year), fetch=fetch, run_id=run_id, **options).load()
        pages = requests.where(landing.api.usable(requests))
        storage.write_loads(landing.landed_records(pages, table, pages), f"{out_root}/{API_TABLES[table][0]}", "YEAR")
        storage.create_mark(spark, f"{marks}/{table}-{year}")

    with ThreadPoolExecutor(at_once) as pool:
        jobs = [pool.submit(extract, table, year) for table in API_TABLES for year in years
                if f"{table}-{year}" not in finished]
    for job in jobs:
        job.result()
    return landing.stored_summary({
        api_table: read_landed(spark, out_root, table)
        if storage.current_parts(spark, f"{out_root}/{table}", "YEAR") else spark.createDataFrame([], SOURCES[table])
        for api_table, (table, _) in API_TABLES.items()})


def api_extraction_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.extraction_audit(Sources(spark, source_dir).api_pages)


def extraction_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """What landing the recorded API pages would change in the stored tables, which stay as they are."""
    src = Sources(spark, source_dir)
    return landing.extraction_impact(src.api_pages, {table: src.table(table) for table in landing.RECORD_KEYS})


def financing_merge_api_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the API's financing records into the stored table of latest revisions.

    The stored table starts from the financing file; every further batch builds on the last
    merge, until that file changes.
    """
    src = Sources(spark, source_dir)
    mark = storage.fingerprint(spark, [f"{source_dir.rstrip('/')}/financing.parquet"])
    root = f"financing_merged/{hashlib.sha256(mark.encode()).hexdigest()[:16]}"
    first = storage.latest_version(spark, session.table_path(spark, root)) is None
    stored = src.financing if first else storage.read_latest(spark, session.table_path(spark, root))
    return _write_table(landing.merge_api_batch(stored, src.api_pages), root, ["YEAR"]).select(
        "COUNTRY", "YEAR", "TYPE", "NAMEWORKEN", "WHOREGIONC", "GAVI_INCOME_STATUS", "VALUE_TRANSFORMED",
        "UPDATED_AT", "source")


# --- end-to-end refresh -----------------------------------------------------------------


REFRESH_INPUTS = ["api_pages", "weo_release", "gni_current", "gni_constant"]
STAGES_SCHEMA = "inputs string, finished array<string>"


def refresh(spark: SparkSession, source_dir: str, out_root: str, *, resume: bool = True) -> DataFrame:
    """Land API pages, parse the release, derive indicators and republish the five metrics.

    ``out_root/_stages`` keeps the finished stages with a fingerprint of the source
    files.  With ``resume`` a refresh that stopped midway skips the stages already
    finished over the same files; changed files, or a refresh that finished, start it anew.
    """
    src = Sources(spark, source_dir)
    landed_root, panel_path = f"{out_root}/landed", f"{out_root}/macro_panel"
    indicators_path, series_path = f"{out_root}/fiscal_indicators", f"{out_root}/chart_series"
    inputs = storage.fingerprint(spark, [f"{source_dir.rstrip('/')}/{t}.parquet" for t in REFRESH_INPUTS])
    stopped = _stopped_after(spark, out_root, inputs) if resume else None
    finished = stopped or []

    def note_stages():
        storage.write_version(spark.createDataFrame([(inputs, finished)], STAGES_SCHEMA).coalesce(1),
                              f"{out_root}/_stages", fmt="json")

    def stage(name, work):
        if name in finished:
            return
        work()
        finished.append(name)
        note_stages()

    if stopped is None:  # from here on, nothing that an earlier refresh finished counts
        storage.write_version(spark.createDataFrame([], MANIFEST_SCHEMA).coalesce(1), f"{landed_root}/_manifest", fmt="json")
        note_stages()
    stage("land", lambda: land_tables(src.api_pages, landed_root))
    stage("macro_panel", lambda: storage.write_version(macro.macro_panel(src.weo_release), panel_path))
    landed = LandedTables(spark, landed_root, source_dir)
    stage("fiscal_indicators", lambda: storage.write_version(
        macro.fiscal_indicators(storage.read_latest(spark, panel_path), landed.coverage), indicators_path))
    stage("publish", lambda: publish.write_series(
        publish.chart_series(publish.SharedFinancing(landed), storage.read_latest(spark, indicators_path)),
        series_path))
    stored = storage.read_latest(spark, series_path, fmt="json", schema=publish.SERIES_SCHEMA)
    return stored.select("metric", "level", "entity",
                         F.map_from_entries(F.array_sort(F.map_entries("series"))).alias("series"))


def _stopped_after(spark: SparkSession, out_root: str, inputs: str) -> list[str] | None:
    """The stages that a refresh over the same files finished before it stopped; None if there is none to go on with."""
    if storage.latest_version(spark, f"{out_root}/_stages") is None:
        return None
    last = storage.read_latest(spark, f"{out_root}/_stages", fmt="json", schema=STAGES_SCHEMA).first()
    return list(last.finished) if last.inputs == inputs and "publish" not in last.finished else None


def end_to_end_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the tables kept for ``source_dir``, going on where a stopped refresh left off.

    After a finished refresh the next call does all stages again.
    """
    folder = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return refresh(spark, source_dir, session.table_path(spark, f"refresh/{folder}"))


# --- model-based views ------------------------------------------------------------------



def fiscal_peer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return analytics.fiscal_peer_clusters(src.weo_release, src.health_finance)


def gghed_gge_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return analytics.gghed_gge_imputation(src.health_finance, src.weo_release)


def fin_sus_revision_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return rev.fin_sus_revision_impact(Sources(spark, source_dir).financing)


def coverage_trend_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.coverage_trend_breaks(Sources(spark, source_dir).coverage)
