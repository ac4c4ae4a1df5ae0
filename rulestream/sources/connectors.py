"""Options for the production source and sink connectors.

The topic is read with Spark's Kafka source and results are written to a
document store. Credentials come from the caller (a secret store or the
environment of the job), never from code or files in this repository.
"""

from __future__ import annotations


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    *,
    username: str | None = None,
    password: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``spark.readStream.format('kafka')`` subscribing to one topic.

    With a username and password the connection uses SASL_SSL with the PLAIN
    mechanism. ``startingOffsets`` only applies to the first run: after that
    the query resumes from its checkpoint. ``maxOffsetsPerTrigger`` caps each
    micro-batch so a backlog is worked off in bounded steps.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if username is not None:
        opts["kafka.security.protocol"] = "SASL_SSL"
        opts["kafka.sasl.mechanism"] = "PLAIN"
        opts["kafka.sasl.jaas.config"] = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{username}" password="{password}";'
        )
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def document_store_options(connection_uri: str, database: str, collection: str) -> dict[str, str]:
    """Options for the MongoDB Spark connector that upsert documents on ``_id``.

    Each result row carries ``_id`` built from topic, partition and offset, so
    a retried micro-batch replaces the documents it wrote instead of adding
    copies.
    """
    return {
        "connection.uri": connection_uri,
        "database": database,
        "collection": collection,
        "operationType": "replace",
        "idFieldList": "_id",
        "upsertDocument": "true",
    }
