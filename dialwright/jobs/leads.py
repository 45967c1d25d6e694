"""Jobs that rank leads and write the ranked list."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from dialwright.jobs.accounts import AccountExports
from dialwright.jobs.uploads import checked_uploads
from dialwright.plans import leads, uploads
from dialwright.sources.exports import DEFAULT_CSV_OPTIONS, CsvOptions, read_export
from dialwright.sources.schemas import EXPORT_ORDER, LEADS
from dialwright.sources.sinks import write_csv, write_table
from dialwright.sources.workspace import short_lived_folders, observe_metrics

log = logging.getLogger(__name__)

_TOP_LEAD_LINE = (
    "#%(priority_rank)d %(lead_name)s (%(priority_score).2f): %(next_action)s"
)


@dataclass(frozen=True)
class RankingRun:
    """The written ranking, with its lead count, mean score and top ten rows."""

    ranked: DataFrame
    leads: int
    mean_score: float | None
    top_ten: list[Row]


def rank_leads(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    as_of: datetime,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
    *,
    null_as_zero: bool = False,
) -> RankingRun:
    """Rank, write and summarize any lead export, such as prospects or a stored account master."""
    with short_lived_folders(spark):
        leads_df = read_export(spark, input_path, LEADS, csv)
        ranked_df = leads.ranked_leads(leads_df, as_of, null_as_zero=null_as_zero)
        sorted_df, get_metrics = observe_metrics(
            leads.sort_by_priority(ranked_df), *leads.build_summary_aggregates()
        )
        written_df = write_csv(sorted_df, output_path)
        top_ten = leads.get_top_leads(ranked_df).collect()
    lead_count, mean_score = get_metrics()
    log.info("Ranked %d leads with a mean score of %s", lead_count, mean_score)
    for lead in top_ten:
        log.info(_TOP_LEAD_LINE, lead.asDict())
    return RankingRun(written_df, lead_count, mean_score, top_ten)


def rank_accounts(
    spark: SparkSession, exports: AccountExports, output_path: str, as_of: datetime
) -> DataFrame:
    """Build the account master from the raw exports, rank it, and return the written ranking."""
    with short_lived_folders(spark):
        return write_ranking(
            leads.ranked_leads(exports.as_leads(spark), as_of), output_path
        )


def rank_uploaded_leads(
    spark: SparkSession, uploads_path: str, output_folder: str, as_of: datetime
) -> DataFrame:
    """Rank the leads in uploaded CSV files, write the ranking to ``ranked``, and return it.

    Empty and malformed files are recorded in ``quarantine``.
    """
    with checked_uploads(spark, uploads_path) as validated_uploads:
        write_table(
            uploads.get_rejected_files(validated_uploads, uploads.READABLE_STATUSES),
            f"{output_folder}/quarantine",
        )
        ranked_df = leads.ranked_leads(
            uploads.parse_uploaded_leads(validated_uploads), as_of
        )
        return write_ranking(ranked_df, f"{output_folder}/ranked", uploads.UPLOAD_ORDER)


def write_ranking(
    ranked_df: DataFrame, output_path: str, row_order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Overwrite ``output_path`` with the ranking as CSV with a header, sorted by rank."""
    return write_csv(leads.sort_by_priority(ranked_df, row_order), output_path)
