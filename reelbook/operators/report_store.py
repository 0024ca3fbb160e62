"""Build a report incrementally in batches, so it can resume after an interruption at any point."""

from pyspark.sql import DataFrame

from reelbook.operators import reports, transcripts
from reelbook.operators.metadata import filter_reportable
from reelbook.operators.routing import get_requested_entries
from reelbook.sources.catalog import Catalog
from reelbook.sources.lookup_tables import LookupTable
from reelbook.sources.schemas import REQUESTED_ENTRY_KEY, VIDEO_KEY
from reelbook.sources.stored_tables import AppendTable
from reelbook.workers.speech import SpeechLoader
from reelbook.workspace import keep, materialize_with_count, scratch_scope


class ReportStore:
    """Manages the `captions`, `speech`, `errors` and `report` tables under one folder.

    Each batch writes its new summaries, then commits its errors and report rows under its batch
    ID. Retrying an interrupted batch skips work already persisted, most importantly transcription.
    Call `prepare` with all videos up front to avoid scanning the cues in every batch.

    A batch reads only the summary buckets that contain its videos.
    """

    def __init__(self, catalog: Catalog, folder: str, load_model: SpeechLoader):
        spark = catalog.spark
        self.catalog = catalog
        self.folder = folder
        self._load_model = load_model
        self.captions = LookupTable(
            spark, f"{folder}/captions", transcripts.SUMMARY_SCHEMA, VIDEO_KEY
        )
        self.speech = LookupTable(
            spark, f"{folder}/speech", transcripts.SUMMARY_SCHEMA, VIDEO_KEY
        )
        self.errors = AppendTable(spark, f"{folder}/errors", reports.ERRORS_SCHEMA)
        self.report = AppendTable(spark, f"{folder}/report", reports.REPORT_SCHEMA)

    def prepare(self, videos: DataFrame) -> None:
        """Compute and persist caption summaries for the `videos` not yet in the store."""
        new_videos, n_new_videos = materialize_with_count(
            self.captions.lacking(videos.select(*VIDEO_KEY))
        )
        if n_new_videos:
            summaries = transcripts.caption_summaries(
                new_videos, self.catalog.narrowed_to(new_videos)
            )
            self.captions.append(self.captions.next_commit(), summaries)

    def add_portion(self, batch_id: int, routed: DataFrame) -> None:
        """Process and commit the `routed` requests as `batch_id`, unless already committed."""
        if not self.report.is_recorded(batch_id):
            self.write_portion(batch_id, routed)
            self.report.record(batch_id)

    def write_portion(self, batch_id: int, routed: DataFrame) -> None:
        """Write a batch's summaries and errors, and stage its report rows for a later commit."""
        with scratch_scope(self.catalog.spark):
            entries = keep(get_requested_entries(routed, self.catalog))
            videos = keep(self.catalog.having("videos", entries))
            summaries = self._summarize(filter_reportable(videos))
            enriched = reports.attach_descriptions(entries, videos, summaries)
            request_entries = keep(
                reports.expand_per_request(routed, enriched, entries)
            )
            self.errors.append(
                batch_id, reports.collect_errors(routed, request_entries)
            )
            self.report.stage(
                batch_id, reports.project_report(request_entries, *REQUESTED_ENTRY_KEY)
            )

    def _summarize(self, videos: DataFrame) -> DataFrame:
        """Return summaries for `videos`, first persisting any missing caption or speech results."""
        self.prepare(videos)
        captions = keep(self.captions.read(matching=videos))
        fallback_videos = transcripts.needs_transcription(captions)
        pending, n_pending = materialize_with_count(
            self.speech.lacking(fallback_videos)
        )
        if n_pending:
            new_summaries = transcripts.speech_summaries(
                pending, self.catalog, self._load_model
            )
            self.speech.append(self.speech.next_commit(), new_summaries)
        return transcripts.with_speech_fallback(
            captions, self.speech.read(matching=fallback_videos)
        )
