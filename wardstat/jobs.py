"""Ready-to-run jobs: each reads the named tables from a folder and returns a DataFrame.

Every function takes ``(spark, tables)`` where ``tables`` is a folder holding
one Parquet file per table (``visit_record.parquet``, ...).  The functions
only wire sources to the operators; the work is in :mod:`wardstat.operators`,
:mod:`wardstat.sources`, :mod:`wardstat.plans` and :mod:`wardstat.streaming`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators import guidance, history, indicators, ledger, merge, models, profile, quality, totals
from wardstat.plans import refresh, source_refresh, staging
from wardstat.plans.late_payments import CarryingRefresh
from wardstat.plans.withdrawal import RevocableRefresh
from wardstat.settings import fresh_dir
from wardstat.sources import generate, staged
from wardstat.sources.sinks import ServingHistory, ServingTable, archive_batch, read_archive, staged_lines_by_kind
from wardstat.sources.state import StateStore
from wardstat.sources.visit_store import VisitStore
from wardstat.streaming import capture, extracts
from wardstat.tables import ID_LISTS, read_table


def _visits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "visit_record")


def _payments(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "reimbursement")


def _history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "history_totals")


def staged_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Typed visits of the staged batch."""
    return staged.parse_visit_lines(read_table(spark, tables, "visit_lines"))


def staged_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Typed payments of the staged batch."""
    return staged.parse_payment_lines(read_table(spark, tables, "payment_lines"))


def _staged_paid(spark: SparkSession, tables: str) -> DataFrame:
    lines = read_table(spark, tables, "visit_lines")
    return totals.paid_visits(
        staged.parse_visit_lines(lines), staged_payments(spark, tables), probe_from=staged.staged_ids(lines)
    )


def _today(spark: SparkSession, tables: str) -> DataFrame:
    return merge.conform(totals.today_totals(_staged_paid(spark, tables)))


def _weekly_merge_inputs(spark: SparkSession, tables: str) -> DataFrame:
    return totals.weekly_today_totals(_visits(spark, tables), _payments(spark, tables))


def _weekly(spark: SparkSession, tables: str) -> DataFrame:
    return totals.weekly_hospital_totals(_visits(spark, tables), _payments(spark, tables))


# --- the staged batch -------------------------------------------------------


def parse_visit_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Staged visit lines read with the fixed visit schema, one row per line; a fatal line fails the job."""
    return staged_visits(spark, tables)


def parse_payment_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Staged payment lines read with the fixed payment schema, one row per line; a fatal line fails the job."""
    return staged_payments(spark, tables)


def staged_line_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Every staged line with irregularities the parser tolerates or rejects, with its issue codes; never fails."""
    return staged.staged_line_issues(
        read_table(spark, tables, "visit_lines"), read_table(spark, tables, "payment_lines")
    )


def visit_reimbursed_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total reimbursement of each visit id in the staged batch."""
    return totals.visit_reimbursed_totals(staged_payments(spark, tables))


def paid_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Staged visits with their total reimbursement, keeping only visits paid in the batch."""
    return _staged_paid(spark, tables)


def inpatient_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Inpatient visits, cost, reimbursement, recoveries and stay days per hospital of the staged batch."""
    return totals.inpatient_totals(_staged_paid(spark, tables))


def outpatient_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Outpatient visits, cost, reimbursement, recoveries and visit days per hospital of the staged batch."""
    return totals.outpatient_totals(_staged_paid(spark, tables))


def single_pass_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Inpatient and outpatient totals per hospital in one pass, keeping hospitals that lack a visit type."""
    return totals.single_pass_totals(_staged_paid(spark, tables))


def today_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The merge input: totals of hospitals with both inpatient and outpatient paid visits in the batch."""
    return _today(spark, tables)


def batch_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Indicators of the staged batch alone, before any merge with the stored totals."""
    return indicators.indicators(_today(spark, tables))


def matched_history_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Batch totals added to the stored totals, for hospitals already stored."""
    return merge.matched_history_totals(_today(spark, tables), _history(spark, tables))


def first_seen_hospitals(spark: SparkSession, tables: str) -> DataFrame:
    """Batch totals of hospitals the stored totals have never seen."""
    return merge.first_seen_hospitals(_today(spark, tables), _history(spark, tables))


def merge_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The batch merged into the stored totals: matched hospitals add up, new ones enter, untouched ones drop out."""
    return merge.merge_totals(_today(spark, tables), _history(spark, tables))


def late_staged_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Staged payments for visits of earlier extracts (lost to the batch totals), per hospital of the visit."""
    return quality.late_staged_payments(
        staged_visits(spark, tables), staged_payments(spark, tables), _visits(spark, tables)
    )


# --- the stored state -------------------------------------------------------


def hospital_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """The nine hospital indicators computed from the stored totals."""
    return indicators.indicators(_history(spark, tables))


def hospital_guidance_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Hospitals ranked for patient guidance by inpatient and by outpatient recovery rate."""
    return indicators.guidance_ranking(_history(spark, tables))


def validate_state(spark: SparkSession, tables: str) -> DataFrame:
    """Every rule a stored hospital row breaks, checked before a merge."""
    return quality.validate_state(_history(spark, tables), read_table(spark, tables, "hospital_list"))


# --- the extract logs -------------------------------------------------------


def weekly_hospital_totals(spark: SparkSession, tables: str) -> DataFrame:
    """One-pass totals per weekly extract and hospital, payments joined within their extract."""
    return _weekly(spark, tables)


def running_hospital_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Cumulative per-hospital totals after each weekly extract."""
    return history.running_hospital_totals(_weekly(spark, tables))


def reimbursed_share_change(spark: SparkSession, tables: str) -> DataFrame:
    """Week-over-week change of each hospital's reimbursed share of cost."""
    return history.reimbursed_share_change(_weekly(spark, tables))


def rolling_weekly_reimbursement(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly reimbursed amount per hospital with a rolling four-week sum."""
    return history.rolling_weekly_reimbursement(_visits(spark, tables), _payments(spark, tables))


def rebuild_state_from_batches(spark: SparkSession, tables: str) -> DataFrame:
    """The stored totals rebuilt by merging every weekly extract, in order, into the stored state."""
    return merge.rebuild_state(_visits(spark, tables), _payments(spark, tables), _history(spark, tables))


def indicators_by_hospital(spark: SparkSession, tables: str) -> DataFrame:
    """Indicators per hospital over all paid visits of the whole history."""
    return indicators.indicators_by(_visits(spark, tables), _payments(spark, tables), ["hospitalid"])


def indicators_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Hospital-style indicators per department over all paid visits."""
    return indicators.indicators_by(_visits(spark, tables), _payments(spark, tables), ["departmentid"])


def indicators_by_doctor(spark: SparkSession, tables: str) -> DataFrame:
    """Hospital-style indicators per doctor over all paid visits."""
    return indicators.indicators_by(_visits(spark, tables), _payments(spark, tables), ["doctorid"])


def indicators_by_disease(spark: SparkSession, tables: str) -> DataFrame:
    """Hospital-style indicators per disease over all paid visits."""
    return indicators.indicators_by(_visits(spark, tables), _payments(spark, tables), ["diseaseid"])


def indicators_by_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Indicators per hospital, department, doctor and disease together, from one pass over paid visits."""
    return indicators.indicators_by_dimensions(_visits(spark, tables), _payments(spark, tables))


def disease_hospital_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """For each disease, the hospitals that treated it by recovery rate and cost, for inpatients and outpatients."""
    return indicators.disease_hospital_ranking(_visits(spark, tables), _payments(spark, tables))


def case_mix_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Each hospital's recoveries and cost beside what its mix of diseases leads one to expect."""
    return guidance.case_mix_indicators(_visits(spark, tables), _payments(spark, tables))


def inpatient_census(spark: SparkSession, tables: str) -> DataFrame:
    """Periods of days on which a hospital held the same number of inpatients."""
    return guidance.inpatient_census(_visits(spark, tables))


def delivery_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Visit and payment rows of each extract by what became of them in the cumulative totals."""
    return ledger.delivery_ledger(_visits(spark, tables), _payments(spark, tables))


def monthly_hospital_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Hospital indicators per calendar month of visit start."""
    return indicators.monthly_indicators(_visits(spark, tables), _payments(spark, tables))


def sampled_hospital_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Hospital indicators estimated from a hashed sample of visits, for fast previews."""
    return profile.sampled_hospital_indicators(_visits(spark, tables), _payments(spark, tables))


def length_of_stay(spark: SparkSession, tables: str) -> DataFrame:
    """Length of stay of every visit, counting the first and the last day."""
    return history.length_of_stay(_visits(spark, tables))


def length_of_stay_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Inpatient visits per hospital and length of stay."""
    return profile.length_of_stay_histogram(_visits(spark, tables))


def top_diseases_per_hospital(spark: SparkSession, tables: str) -> DataFrame:
    """The ten diseases with the highest total visit cost in each hospital."""
    return profile.top_diseases_per_hospital(_visits(spark, tables))


def doctor_recovery_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Doctors ranked within their department by inpatient recovery rate."""
    return profile.doctor_recovery_rank(_visits(spark, tables))


def payment_delay_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Days from discharge to payment per hospital, over all visit-payment pairs."""
    return profile.payment_delay_stats(_visits(spark, tables), _payments(spark, tables))


def cost_outlier_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Visits costing more than three standard deviations above their hospital and visit type."""
    return profile.cost_outlier_visits(_visits(spark, tables))


def approx_distinct_doctors(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct doctors per hospital (HLL sketch)."""
    return profile.approx_distinct_doctors(_visits(spark, tables))


def approx_cost_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile cost per hospital and visit type."""
    return profile.approx_cost_quantiles(_visits(spark, tables))


def approx_top_diseases(spark: SparkSession, tables: str) -> DataFrame:
    """Approximately the twenty most frequent diseases (frequent-items sketch)."""
    return profile.approx_top_diseases(_visits(spark, tables))


def visit_quality_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Data-quality problem counts per weekly extract of the visit table."""
    return quality.visit_quality_counts(_visits(spark, tables))


def unknown_reference_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Visit ids that match no entry of their id list, with row counts."""
    lists = {kind: read_table(spark, tables, name) for kind, name in ID_LISTS.items()}
    return quality.unknown_reference_ids(_visits(spark, tables), lists)


def near_match_hospital_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Unknown visit hospital ids that match a list entry up to case and surrounding spaces."""
    return quality.near_match_hospital_ids(_visits(spark, tables), read_table(spark, tables, "hospital_list"))


def stay_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Visits whose stay dates are missing or reversed."""
    return quality.stay_anomalies(_visits(spark, tables))


def visit_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Visits delivered in more than one version, and whether their cost changed."""
    return quality.visit_corrections(_visits(spark, tables))


def duplicate_payment_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Payment rows delivered more than once, identical in every column."""
    return quality.duplicate_payment_rows(_payments(spark, tables))


def orphan_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Payments that match no visit, and payments without a visit id, per weekly extract."""
    return quality.orphan_payments(_visits(spark, tables), _payments(spark, tables))


def unpaid_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Visits unpaid within their extract, and visits never paid, per hospital and visit type."""
    return quality.unpaid_visits(_visits(spark, tables), _payments(spark, tables))


def over_reimbursed_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Visits whose payments add up to more than their cost."""
    return quality.over_reimbursed_visits(_visits(spark, tables), _payments(spark, tables))


def late_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Payments delivered in a later extract than their visit, which the per-batch totals lose."""
    return quality.late_payments(_visits(spark, tables), _payments(spark, tables))


# --- jobs with sinks ----------------------------------------------------------
#
# These write under a fresh folder inside the session's shared folder
# (``spark.checkpoint.dir``) and return what they wrote, read back.

RUN_DATE = "2027-01-03"
BATCH_ID = "b1"
EXTRACT_DATE = "2026-12-27"
WITHDRAWN_DATE = "2027-01-10"
ROWS_PER_FILE = 460000


def _lines(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "visit_lines"), read_table(spark, tables, "payment_lines")


def _store(spark: SparkSession, tables: str, work: str) -> StateStore:
    return StateStore(spark, f"{work}/state", initial=_history(spark, tables))


def batch_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """One staged batch end to end (totals, merge, state upsert, publish, archive); returns the new state."""
    work = fresh_dir(spark, "batch-refresh")
    visit_lines, payment_lines = _lines(spark, tables)
    return refresh.batch_refresh(
        _store(spark, tables, work),
        visit_lines,
        payment_lines,
        ServingTable(path=f"{work}/serving"),
        f"{work}/archive",
        BATCH_ID,
        RUN_DATE,
    )


def resume_interrupted_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """A refresh stopped after the state commit, restarted; returns the state, counting the batch once."""
    work = fresh_dir(spark, "resume-refresh")
    visit_lines, payment_lines = _lines(spark, tables)
    store = _store(spark, tables, work)
    serving = ServingTable(path=f"{work}/serving")
    args = (store, visit_lines, payment_lines, serving, f"{work}/archive", BATCH_ID, RUN_DATE)
    refresh.batch_refresh(*args, steps=("state",))
    return refresh.batch_refresh(*args)


def merge_and_publish(spark: SparkSession, tables: str) -> DataFrame:
    """The analytics job: merge the batch into the stored totals and publish indicators; returns the serving table."""
    work = fresh_dir(spark, "merge-publish")
    visit_lines, payment_lines = _lines(spark, tables)
    return refresh.merge_and_publish(
        _store(spark, tables, work), visit_lines, payment_lines, ServingTable(path=f"{work}/serving"), BATCH_ID
    )


def publish_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the serving table with indicators of the stored totals, then read it back."""
    work = fresh_dir(spark, "publish")
    return refresh.publish_state(_store(spark, tables, work), ServingTable(path=f"{work}/serving"))


def upsert_state(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the merged batch totals into the stored state as a new version; returns the new state."""
    work = fresh_dir(spark, "upsert")
    visit_lines, payment_lines = _lines(spark, tables)
    store = _store(spark, tables, work)
    refresh.commit_batch(store, visit_lines, payment_lines, BATCH_ID)
    return store.load()


def load_state_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The latest committed version of the stored totals (empty and typed on a first run)."""
    store = StateStore(spark, f"{fresh_dir(spark, 'snapshot')}/state")
    store.bootstrap(_history(spark, tables))
    return store.load()


def archive_staged_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the staged lines under run date and batch id, then read that date back."""
    root = f"{fresh_dir(spark, 'archive')}/archive"
    visit_lines, payment_lines = _lines(spark, tables)
    archive_batch(visit_lines, payment_lines, root, RUN_DATE, BATCH_ID)
    return read_archive(spark, root, RUN_DATE)


def extract_table_to_staging(spark: SparkSession, tables: str) -> DataFrame:
    """Extract one weekly increment of the source tables to staging text, then read the lines back."""
    folder = f"{fresh_dir(spark, 'extract')}/staging"
    staging.extract_increment(_visits(spark, tables), _payments(spark, tables), folder, EXTRACT_DATE)
    visit_lines, payment_lines = staging.read_staging(spark, folder)
    return staged_lines_by_kind(visit_lines, payment_lines)


def load_staged_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the staged batch into typed tables partitioned by run date; returns that date's visits."""
    root = f"{fresh_dir(spark, 'staged-batch')}/batches"
    visit_lines, payment_lines = _lines(spark, tables)
    staging.store_staged_batch(visit_lines, payment_lines, root, RUN_DATE)
    return staging.read_stored_batch(spark, root, "visits", RUN_DATE)


def write_rolled_tsv(spark: SparkSession, tables: str) -> DataFrame:
    """Append the visit table as text files of at most a fixed number of lines, then read them back."""
    folder = f"{fresh_dir(spark, 'rolled-tsv')}/visits"
    staging.write_rolled_tsv(_visits(spark, tables), folder, ROWS_PER_FILE)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def latest_visit_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The current visit table: the latest version of each visit, written and read back."""
    path = f"{fresh_dir(spark, 'current-visits')}/visits"
    history.latest_visit_versions(_visits(spark, tables)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def paid_visit_store(spark: SparkSession, tables: str) -> DataFrame:
    """Visits with their payment totals, from both tables stored by visit id so that the join moves no rows."""
    work = fresh_dir(spark, "visit-store")
    store = VisitStore(spark, work, "visit_store_" + work.rsplit("-", 1)[1])
    store.build(_visits(spark, tables), _payments(spark, tables))
    return store.paid_visits()


def _later_batches(spark: SparkSession, tables: str) -> list[tuple]:
    """(run date, visit lines, payment lines) of the batches staged after the first, by date."""
    visit_lines = spark.read.parquet(f"{tables}/later_visit_lines.parquet")
    payment_lines = spark.read.parquet(f"{tables}/later_payment_lines.parquet")
    days = visit_lines.select("run_date").union(payment_lines.select("run_date")).where("run_date is not null").distinct()
    return [
        (day, *(t.where(F.col("run_date") == F.lit(day)).select("line") for t in (visit_lines, payment_lines)))
        for day in sorted(r["run_date"] for r in days.collect())
    ]


def _batches(spark: SparkSession, tables: str) -> list[tuple]:
    """(batch id, run date, visit lines, payment lines) of every staged batch, by date."""
    days = [(RUN_DATE, *_lines(spark, tables)), *_later_batches(spark, tables)]
    return [(f"b{i}", *batch) for i, batch in enumerate(days, 1)]


def batch_refresh_sequence(spark: SparkSession, tables: str) -> DataFrame:
    """Several staged batches in a row, the second followed by a replay of the first; the state after each run."""
    work = fresh_dir(spark, "refresh-sequence")
    store, serving = _store(spark, tables, work), ServingTable(path=f"{work}/serving")
    batches = _batches(spark, tables)
    runs = [*batches[:2], batches[0], *batches[2:]]
    states = []
    for run, (batch_id, day, visit_lines, payment_lines) in enumerate(runs, 1):
        state = refresh.batch_refresh(store, visit_lines, payment_lines, serving, f"{work}/archive", batch_id, day)
        about = F.lit(run).alias("run"), F.lit(batch_id).alias("batch_id"), F.lit(str(day)).cast("date").alias("run_date")
        states.append(state.select(*about, "*"))
    return reduce(DataFrame.unionByName, states)


def refresh_with_late_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Every staged batch in a row, counting visits from the run in which their first payment arrives; each state."""
    work = fresh_dir(spark, "carrying-refresh")
    plan, serving = CarryingRefresh(_store(spark, tables, work), f"{work}/carried"), ServingTable(path=f"{work}/serving")
    states = [
        plan.refresh(visit_lines, payment_lines, batch_id, serving).select(F.lit(str(day)).cast("date").alias("run_date"), "*")
        for batch_id, day, visit_lines, payment_lines in _batches(spark, tables)
    ]
    return reduce(DataFrame.unionByName, states)


def withdraw_batch(spark: SparkSession, tables: str, run_date: str = WITHDRAWN_DATE) -> DataFrame:
    """The state after all staged batches were merged and the one of ``run_date`` was taken back."""
    work = fresh_dir(spark, "withdrawal")
    plan, serving = RevocableRefresh(_store(spark, tables, work), work), ServingTable(path=f"{work}/serving")
    batches = _batches(spark, tables)
    for batch_id, _, visit_lines, payment_lines in batches:
        plan.refresh(visit_lines, payment_lines, batch_id, serving)
    wrong = next((batch_id for batch_id, day, *_ in batches if str(day) == str(run_date)), "none")
    return plan.withdraw(wrong, serving)


def serving_history(spark: SparkSession, tables: str) -> DataFrame:
    """What was published after each weekly extract, kept under the extract's date."""
    after = merge.states_after_batches(_history(spark, tables), _weekly_merge_inputs(spark, tables))
    snapshots = indicators.indicators(after.withColumn("batch_id", F.col("batch_date").cast("string")), ("batch_id", "hospitalid"))
    history_of = ServingHistory(f"{fresh_dir(spark, 'serving-history')}/snapshots")
    history_of.publish(snapshots)
    return history_of.read(spark, snapshots.schema)


def hospital_indicator_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How the last staged batch changed each hospital's indicators, from the two latest state versions."""
    store = _store(spark, tables, fresh_dir(spark, "indicator-drift"))
    for batch_id, _, visit_lines, payment_lines in _batches(spark, tables):
        refresh.commit_batch(store, visit_lines, payment_lines, batch_id)
    previous, latest = [None, *store.versions()][-2:]
    return indicators.indicator_changes(store.read_version(latest), store.read_version(previous))


def refresh_from_source(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the latest increment of the source tables and refresh the state with it; returns the new state."""
    work = fresh_dir(spark, "source-refresh")
    return source_refresh.refresh_from_source(
        _store(spark, tables, work),
        _visits(spark, tables),
        _payments(spark, tables),
        f"{work}/staging",
        ServingTable(path=f"{work}/serving"),
        f"{work}/archive",
        dt.date.fromisoformat(str(EXTRACT_DATE)),
    )


# --- streams ------------------------------------------------------------------


def _landing(spark: SparkSession, tables: str, work: str) -> str:
    extracts.land_extracts(_visits(spark, tables), _payments(spark, tables), f"{work}/landing")
    return f"{work}/landing"


def streaming_hospital_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per-hospital totals kept current by a stream of weekly extracts, one per micro-batch."""
    work = fresh_dir(spark, "stream-totals")
    extracts.start_hospital_totals(spark, _landing(spark, tables, work), f"{work}/totals", f"{work}/checkpoint").awaitTermination()
    return extracts.read_hospital_totals(spark, f"{work}/totals")


def streaming_state_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The cumulative state after a stream has merged every weekly extract, one per micro-batch."""
    work = fresh_dir(spark, "stream-upsert")
    store, serving = _store(spark, tables, work), ServingTable(path=f"{work}/serving")
    extracts.start_state_upsert(spark, _landing(spark, tables, work), store, serving, f"{work}/checkpoint").awaitTermination()
    return store.load()


def streaming_staged_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Visits parsed from staged text files by a stream, each file once."""
    work = fresh_dir(spark, "stream-ingest")
    read_table(spark, tables, "visit_lines").repartition(4).write.text(f"{work}/staging")
    extracts.start_staged_ingest(spark, f"{work}/staging", f"{work}/visits", f"{work}/checkpoint").awaitTermination()
    return extracts.read_ingested(spark, f"{work}/visits")


def streaming_payment_capture(spark: SparkSession, tables: str) -> DataFrame:
    """Payments that arrive within eight weeks of their visit, from a join of two streams."""
    work = fresh_dir(spark, "stream-capture")
    capture.start_payment_capture(spark, _landing(spark, tables, work), f"{work}/captured", f"{work}/checkpoint").awaitTermination()
    return capture.read_captured(spark, f"{work}/captured")


# --- synthetic tables -----------------------------------------------------------

GENERATED_VISITS = 100000
GENERATOR_SEED = 42


def _id_lists(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {kind: read_table(spark, tables, name) for kind, name in ID_LISTS.items()}


def generate_visit_table(spark: SparkSession, tables: str) -> DataFrame:
    """Synthetic visits drawn from the id lists, one inpatient to three outpatients."""
    return generate.generate_visits(spark, _id_lists(spark, tables), GENERATED_VISITS, GENERATOR_SEED, RUN_DATE)


def generate_payment_table(spark: SparkSession, tables: str) -> DataFrame:
    """Synthetic payments for synthetic visits, together at most 80% of each visit's cost."""
    visits = generate.generate_visits(spark, _id_lists(spark, tables), GENERATED_VISITS, GENERATOR_SEED, RUN_DATE)
    return generate.generate_payments(visits, GENERATOR_SEED)


# --- models -------------------------------------------------------------------


def recovery_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Recovery probability of recent visits from a model trained on earlier extracts."""
    return models.recovery_classifier(_visits(spark, tables))


def cost_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted cost of recent visits from a model trained on earlier extracts."""
    return models.cost_regression(_visits(spark, tables))


def hospital_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Hospitals grouped into segments of similar cost, stay, reimbursement and recovery profile."""
    return models.hospital_segments(_history(spark, tables), _visits(spark, tables), _payments(spark, tables))


def weekly_volume_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast visit counts and cost per hospital for the next weekly extracts."""
    return models.weekly_volume_forecast(_visits(spark, tables))
