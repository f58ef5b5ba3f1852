"""Writing the keyed event log: JSON lines per topic folder, the console, or a broker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Producer settings for durable publishing: acknowledged by all replicas, short linger, retries.
BROKER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.linger.ms": "10",
    "kafka.retries": "5",
    "kafka.enable.idempotence": "true",
}


def write_event_log(lines: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write (topic, line) rows as text, one folder per topic (`topic=<name>`)."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    lines.select("topic", "line").write.mode(mode).partitionBy("topic").text(folder)


def read_written_log(spark, folder: str) -> DataFrame:
    return spark.read.text(folder).select(F.col("topic"), F.col("value").alias("line"))


def broker_records(log: DataFrame) -> DataFrame:
    """Rows in the broker writer's layout: topic, UTF-8 key bytes, UTF-8 JSON value bytes."""
    return log.select(
        F.col("topic"), F.encode(F.col("msg_key"), "UTF-8").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value")
    )


def broker_options(bootstrap_servers: str, **producer: str) -> dict[str, str]:
    """Options of Spark's Kafka writer; `producer` adds or replaces settings of the producer, with
    underscores for dots."""
    return {"kafka.bootstrap.servers": bootstrap_servers, **BROKER_OPTIONS, **{f"kafka.{name.replace('_', '.')}": value for name, value in producer.items()}}


def send_to_broker(log: DataFrame, bootstrap_servers: str, **producer: str) -> None:
    """Publish records to their topics; each task's producer waits for all replicas."""
    broker_records(log).write.format("kafka").options(**broker_options(bootstrap_servers, **producer)).save()


def console_lines(lines: DataFrame, n: int = 20) -> None:
    lines.show(n, truncate=False)
