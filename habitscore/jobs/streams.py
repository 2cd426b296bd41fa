"""Streaming job entry points. Each mode reads from ``<inbox>/<table>`` and writes to ``<stream_dir>/<mode>``."""

from pyspark.sql import SparkSession

from habitscore.jobs.sequence import load_model
from habitscore.jobs.settings import Settings
from habitscore.models.inference import SequenceModel
from habitscore.models.trees import TreeModel
from habitscore.streaming.checkins import CheckinIngest, ClientHabits, GymDensity
from habitscore.streaming.job import StreamJob, read_stream
from habitscore.streaming.scores import RunConfusionMatrix
from habitscore.streaming.visits import LiveScores, RecentVisits, StepStatistics

STREAMS = (
    "ingest",
    "density",
    "habits",
    "recent",
    "statistics",
    "tree_scores",
    "sequence_scores",
    "confusion",
)


def create_stream_job(spark: SparkSession, settings: Settings, mode: str) -> StreamJob:
    """Create the job for a mode in ``STREAMS``, which the caller can start or use to read its output."""
    output_dir = f"{settings.required('stream_dir')}/{mode}"

    def create_scoring_job(model: SequenceModel | TreeModel) -> StreamJob:
        gyms = settings.table(spark, "gyms")
        gym_labels = settings.required("gym_labels")
        return LiveScores(
            spark, output_dir, model, gyms, gym_labels, settings.visit_count
        )

    match mode:
        case "ingest":
            return CheckinIngest(spark, output_dir)
        case "density":
            return GymDensity(spark, output_dir)
        case "habits":
            return ClientHabits(spark, output_dir)
        case "recent":
            return RecentVisits(spark, output_dir, settings.required("visit_count"))
        case "statistics":
            return StepStatistics(spark, output_dir)
        case "tree_scores":
            return create_scoring_job(settings.models(spark).load_trees())
        case "sequence_scores":
            return create_scoring_job(load_model(spark, settings))
        case "confusion":
            return RunConfusionMatrix(
                spark, output_dir, settings.table(spark, "members")
            )
    raise ValueError(f"unknown stream {mode!r}; choose from {', '.join(STREAMS)}")


def run_stream(spark: SparkSession, settings: Settings, mode: str) -> StreamJob:
    """Process the available input files and return the job. If a trigger interval is configured, keep running."""
    job = create_stream_job(spark, settings, mode)
    stream_df = read_stream(
        spark,
        f"{settings.required('inbox')}/{job.source}",
        job.source,
        settings.files_per_delivery,
    )
    job.start(stream_df, settings.every).awaitTermination()
    return job
