"""Streaming jobs for early-warning features, risk scores and advisor notices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit

from cohortlens.domain import COURSE_KEY, CUTOFF_DAY, ENROLMENT_KEY
from cohortlens.functions.encoding import is_running
from cohortlens.jobs.early_store import EarlyFeatureStore
from cohortlens.operators import alerts, early_features
from cohortlens.operators.joins import join_summary, union_by_name
from cohortlens.operators.risk_models import CalibratedModel
from cohortlens.runtime.scratch import materialize
from cohortlens.sources.batch_tables import AppendTable, UpsertTable
from cohortlens.sources.tables import Tables
from cohortlens.streaming.base import LiveJob

_PRESENTATION_KEY = ["code_presentation"]


class LiveEarlyActivity(LiveJob):
    """Aggregates each enrolment's activity up to the cutoff day, including late-arriving data."""

    streamed = ("student_vle",)

    def __init__(self, tables: Tables, inbox: str, output_dir: str):
        super().__init__(tables, inbox, output_dir)
        self.store = EarlyFeatureStore(self.spark, self.output_dir)

    def changes(self, clicks: DataFrame) -> DataFrame:
        """Filter the stream to clicks up to the cutoff day."""
        return early_features.filter_early_clicks(clicks).drop("received_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the enrolments affected by the batch."""
        self.store.merge(batch_df, self.tables.sites, batch_id)

    def result(self) -> DataFrame:
        """Return the activity features of each enrolment with early clicks."""
        return self.store.behaviour().select(
            *ENROLMENT_KEY, *early_features.ACTIVITY_FEATURES
        )


class LiveRiskScores(LiveEarlyActivity):
    """Scores and tiers all running enrolments with a saved model, even those with no activity.

    A new record changes its module's peer statistics, so each batch rescores the running
    enrolments and writes the rows that changed. Only their presentations are read: past cohorts
    contribute to the peer statistics through one row of pre-aggregated moments per course.
    """

    streamed = ("student_vle", "student_assessment")

    def __init__(self, tables: Tables, inbox: str, output_dir: str, model_dir: str):
        super().__init__(tables, inbox, output_dir)
        self.running = tables.enrolments.filter(is_running())
        self.model = CalibratedModel.load(self.spark, model_dir)
        self.risks = UpsertTable(
            self.spark, f"{self.output_dir}/risks", ENROLMENT_KEY, _PRESENTATION_KEY
        )

    def changes(self, clicks: DataFrame, submissions: DataFrame) -> DataFrame:
        """Union the new early clicks and submissions."""
        early_submissions = early_features.filter_early_submissions(
            submissions, self.tables.assessments
        )
        return union_by_name([super().changes(clicks), early_submissions])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch into the feature store and rescore the running enrolments."""
        super().process(batch_df, batch_id)
        self.store.update_peers(batch_id)
        features = early_features.assemble_features(
            self.running,
            self.tables.registrations,
            self.store.compared_with_peers(self.running),
        )
        scored = features.withColumn("risk", self.model.risk()).select(
            *ENROLMENT_KEY,
            "total_clicks_w6",
            "num_submissions_w6",
            "risk",
            alerts.risk_tier(),
        )
        self.risks.write_changed(materialize(scored), batch_id)

    def result(self) -> DataFrame:
        """Return the current risk score of each running enrolment."""
        return self._current_risks()

    def _current_risks(self) -> DataFrame:
        return self.risks.read(touching=self.running).join(
            self.running, ENROLMENT_KEY, "left_semi"
        )


class LiveEscalations(LiveRiskScores):
    """Emits a notice each time a running enrolment's risk rises into the alert or critical tier.

    The model treats future weeks as inactivity, so notices are suppressed until a course is past
    the cutoff day. The current date is taken from the latest arrival timestamp. Course days count
    from ``start_date``, falling back to the earliest start date in the same presentation. If both
    are missing, monitoring starts once the course has a click on the cutoff day.
    """

    def __init__(self, tables: Tables, inbox: str, output_dir: str, model_dir: str):
        super().__init__(tables, inbox, output_dir, model_dir)
        self.arrivals = AppendTable(self.spark, f"{self.output_dir}/latest_arrivals")
        self.tiers = UpsertTable(
            self.spark, f"{self.output_dir}/tiers", ENROLMENT_KEY, _PRESENTATION_KEY
        )
        self.notices = AppendTable(
            self.spark, f"{self.output_dir}/notices", _PRESENTATION_KEY
        )

    def changes(self, clicks: DataFrame, submissions: DataFrame) -> DataFrame:
        """Union the new early records with the arrival timestamps of all records."""
        arrivals = [
            df.selectExpr("received_at AS arrival") for df in (clicks, submissions)
        ]
        return union_by_name([super().changes(clicks, submissions), *arrivals])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Rescore, then commit the notices before the tiers they were derived from."""
        super().process(batch_df.dropna(subset="id_student"), batch_id)
        self.arrivals.write(batch_df.agg(F.max("arrival").alias("arrival")), batch_id)
        risks_with_day = join_summary(
            self._current_risks(), self._course_days(), COURSE_KEY
        )
        monitored = materialize(risks_with_day.filter("is_watched"))
        previous_tiers = (
            self.tiers.read(touching=monitored)
            if self.tiers.batches()
            else monitored.limit(0)
        )
        notices = alerts.escalations(monitored, previous_tiers, keep=["course_day"])
        self.notices.write(notices.withColumn("batch_no", lit(batch_id)), batch_id)
        self.tiers.write_changed(monitored.select(*ENROLMENT_KEY, "tier"), batch_id)

    def result(self) -> DataFrame:
        """Return all notices so far, each with its course day and the batch that emitted it."""
        return self.notices.read()

    def _course_days(self) -> DataFrame:
        """Return the current ``course_day`` and ``is_watched`` flag for each course."""
        today = self.arrivals.read().agg(F.max("arrival").cast("date")).first()[0]
        courses = (
            self.running.select(*COURSE_KEY)
            .distinct()
            .join(self.tables.courses, COURSE_KEY, "full")
            .join(self.store.peers.read(), COURSE_KEY, "left")
        )
        earliest_start = F.min("start_date").over(
            Window.partitionBy(*_PRESENTATION_KEY)
        )
        day = datediff(lit(today), coalesce("start_date", earliest_start))
        is_monitored = coalesce(
            day > CUTOFF_DAY, col("last_active_day_w6.greatest") == CUTOFF_DAY
        )
        return courses.select(
            *COURSE_KEY, day.alias("course_day"), is_monitored.alias("is_watched")
        )
