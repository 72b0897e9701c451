"""Jobs that run the ingest stream over the topic and read the tables it wrote."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewire import schemas
from tidewire.operators import enrich, history, maintenance
from tidewire.plans.common import HISTORY, HOT, MESSAGES, dictionary, hot, table_path, topic_as_of
from tidewire.settings import DEFAULT, Retention, Settings
from tidewire.sinks import fs
from tidewire.streaming import aggregates, alerts, recovery
from tidewire.streaming.ingest_job import IngestJob, IngestTables, read_metrics, run_ingest


@dataclass
class StreamRun:
    tables: IngestTables
    as_of: object


def run_stream(spark: SparkSession, tables_dir: str, as_of=None, settings: Settings = DEFAULT,
               with_history: bool = False, max_files_per_trigger: int | None = None,
               enrichment=None, enriched: bool = False) -> StreamRun:
    """Run the ingest stream over the whole topic into fresh tables seeded with the stored ones."""
    as_of = topic_as_of(spark, tables_dir, as_of)
    root = fs.work_root(spark)
    tables = IngestTables.at(spark, root, hot_initial=table_path(tables_dir, HOT),
                             analytics_initial=table_path(tables_dir, HISTORY) if with_history else None,
                             enriched=enriched)
    job = IngestJob(spark, tables, as_of, settings, enrich=enrichment)
    run_ingest(spark, table_path(tables_dir, MESSAGES), tables, f"{root}/_checkpoint",
               as_of=as_of, settings=settings, max_files_per_trigger=max_files_per_trigger, job=job)
    return StreamRun(tables, as_of)


def enriched_stream_features(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Features of every distinct valid streamed message, computed before routing.

    Sentiment and topics use the caller's lexicon and dictionary; keywords are
    scored against the document frequencies of the stored articles, fixed when
    the stream starts, so the features do not depend on batch boundaries.
    """
    run = run_stream(spark, tables_dir, as_of, enrichment=_enrichment(spark, tables_dir))
    return run.tables.features.read(schemas.FEATURES)


def _enrichment(spark: SparkSession, tables_dir: str) -> enrich.StreamEnrichment:
    from tidewire.plans.common import lexicon
    from tidewire.plans.enrich_jobs import keyword_document_frequency

    return enrich.StreamEnrichment(lexicon(spark, tables_dir), dictionary(spark, tables_dir),
                                   keyword_document_frequency(spark, tables_dir))


def ingest_enriched_articles(spark: SparkSession, tables_dir: str, as_of=None, hot_days: int = 7) -> DataFrame:
    """The ingest with every optional stage: missing ids filled, categories normalised, features stored with each row."""
    settings = Settings(retention=Retention(hot_days=hot_days), fill_ids=True, normalize_categories=True)
    return run_stream(spark, tables_dir, as_of, settings, enrichment=_enrichment(spark, tables_dir),
                      enriched=True).tables.analytics.read_batches()


def recover_rejected_messages(spark: SparkSession, tables_dir: str, as_of=None, hot_days: int = 7) -> DataFrame:
    """The messages that the ingest stream rejected, read again more leniently; what this saves is stored."""
    run = run_stream(spark, tables_dir, as_of, _keeping(hot_days))
    return recovery.recover_rejected(run.tables, run.as_of, hot_days)


def _keeping(hot_days: int) -> Settings:
    return Settings(retention=Retention(hot_days=hot_days))


def ingest_news_stream(spark: SparkSession, tables_dir: str, as_of=None, hot_days: int = 7) -> DataFrame:
    """The analytics rows the ingest stream appended: one per distinct valid message."""
    return run_stream(spark, tables_dir, as_of, _keeping(hot_days)).tables.analytics.read_batches()


def hot_table_after_stream(spark: SparkSession, tables_dir: str, as_of=None, hot_days: int = 7) -> DataFrame:
    """The keyed hot table after the stream merged its hot articles into the stored one."""
    return maintenance.hot_view(run_stream(spark, tables_dir, as_of, _keeping(hot_days)).tables.hot)


def analytics_table_after_stream(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The stored analytics rows plus every row the stream appended."""
    return run_stream(spark, tables_dir, as_of, with_history=True).tables.analytics.read()


def ingest_unvalidated(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The ingest stream with validation off: every distinct message is stored."""
    settings = Settings(validate=False)
    return run_stream(spark, tables_dir, as_of, settings).tables.analytics.read_batches()


def batch_storage_metrics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The storage-metrics row of the topic processed as one micro-batch."""
    return read_metrics(run_stream(spark, tables_dir, as_of).tables)


def hot_table_refresh(spark: SparkSession, tables_dir: str, as_of=None, hot_days: int = 7) -> DataFrame:
    """Merge the stream's hot articles into the hot table, then expire old rows."""
    run = run_stream(spark, tables_dir, as_of, _keeping(hot_days))
    maintenance.expire_hot(run.tables.hot, run.as_of, hot_days)
    return maintenance.hot_view(run.tables.hot)


def publish_hot_changes(spark: SparkSession, tables_dir: str, as_of=None, hot_days: int = 7) -> DataFrame:
    """Refresh the hot table from the stream, and write what changed as rows and as messages keyed by id."""
    after = hot_table_refresh(spark, tables_dir, as_of, hot_days)
    root = fs.work_root(spark)
    changes = history.hot_changes(hot(spark, tables_dir), after)
    changes.write.parquet(f"{root}/changes")
    written = spark.read.schema(changes.schema).parquet(f"{root}/changes")
    history.change_messages(written).write.parquet(f"{root}/messages")
    return written


def topic_alerts(spark: SparkSession, tables_dir: str, as_of=None, hot_days: int = 7) -> DataFrame:
    """One alert per hot article and topic, appended by a checkpointed stream over the topic."""
    return alerts.run_topic_alerts(spark, table_path(tables_dir, MESSAGES), dictionary(spark, tables_dir), fs.work_root(spark),
                                   topic_as_of(spark, tables_dir, as_of), hot_days)


def stream_keywords_fixed_df(spark: SparkSession, tables_dir: str, df_table: str | None = None) -> DataFrame:
    """Keywords of every distinct valid streamed message against a fixed frequency table."""
    from tidewire.plans.enrich_jobs import keyword_document_frequency
    table = (spark.read.parquet(df_table) if df_table
             else keyword_document_frequency(spark, tables_dir))
    return aggregates.run_stream_keywords(spark, table_path(tables_dir, MESSAGES), table,
                                          fs.work_root(spark), topic_as_of(spark, tables_dir))


def streaming_source_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-outlet daily volume kept by a checkpointed streaming query."""
    return aggregates.run_source_volume(spark, table_path(tables_dir, MESSAGES), fs.work_root(spark),
                                        topic_as_of(spark, tables_dir))


def streaming_hot_category_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Hot articles per category kept by a checkpointed streaming query."""
    return aggregates.run_hot_category_counts(spark, table_path(tables_dir, MESSAGES),
                                              fs.work_root(spark), topic_as_of(spark, tables_dir, as_of))


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read as a stream with the envelope schema, decoded, through a checkpointed file sink.

    The file sink logs committed files beside its output, so a restarted
    stream neither loses nor repeats a micro-batch.
    """
    from tidewire.operators import ingest
    from tidewire.sources.messages import stream_messages

    root = fs.work_root(spark)
    query = (ingest.decode_envelope(stream_messages(spark, table_path(tables_dir, MESSAGES)))
             .writeStream.format("parquet").option("path", f"{root}/messages")
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    aggregates._drain(query)
    return spark.read.schema("key string, value string, topic string, partition int, offset bigint, "
                             "timestamp timestamp").parquet(f"{root}/messages")
