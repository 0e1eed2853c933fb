"""Load a backlog directly from folders of raw JSON responses and raw CSV files."""

from functools import reduce

from pyspark.sql.functions import array, lit

from spinledger.jobs.ingest import validate_responses
from spinledger.jobs.loading import validate_files
from spinledger.jobs.summaries import refresh_summary
from spinledger.operators.picking import first_rows
from spinledger.plans import features
from spinledger.schemas import FEATURE_RESPONSES
from spinledger.sources import raw_files
from spinledger.sources.history import PLAY_KEY, new_load_id
from spinledger.sources.scratch import checkpoint, scratch_scope
from spinledger.sources.storage import empty_dataframe
from spinledger.sources.warehouse import Warehouse


@scratch_scope()
def load_folders(
    warehouse: Warehouse,
    plays_dir: str | None = None,
    features_dir: str | None = None,
    csv_dir: str | None = None,
) -> str:
    """Append the folders' plays that are not yet in the history, and refresh the summary.

    See ``raw_files`` for the folder layout. Deduplication keeps the earliest fetch, breaking ties
    by CSV before JSON, then file or batch, then position. Failed responses and invalid items go
    to ``poll_quarantine`` and rejected files to ``refused_files``. Returns the load id.
    """
    spark, candidates = warehouse.spark, []
    if not (plays_dir or csv_dir):
        raise ValueError(
            "Name a folder of play responses, a folder of CSV files or both."
        )
    if csv_dir:
        records = validate_files(
            raw_files.read_files(spark, csv_dir, "*.csv"), warehouse
        )
        candidates.append(
            records.withColumn("turn", array(lit(0), "file_id", "record_no"))
        )
    if plays_dir:
        items = validate_responses(
            raw_files.read_play_documents(spark, plays_dir), warehouse
        )
        feature_responses = empty_dataframe(spark, FEATURE_RESPONSES)
        if features_dir:
            feature_responses = raw_files.read_feature_documents(spark, features_dir)
        audio_features = features.latest_fetched_features(feature_responses)
        enriched = features.enrich(items, audio_features, features.hot_tracks(items))
        candidates.append(
            enriched.withColumn("turn", array(lit(1), "batch_id", "position"))
        )

    all_plays = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), candidates
    )
    deduped = checkpoint(first_rows(all_plays, PLAY_KEY, ["upload_timestamp", "turn"]))
    history = warehouse.history()
    load_id = new_load_id()
    new_plays = history.lacking(deduped)
    if history.exists():
        # The plays are both counted and written, so checkpoint to scan the history only once.
        new_plays = checkpoint(new_plays)
    history.add(new_plays, load_id)
    refresh_summary(warehouse)
    return load_id
