"""Connector options are built from arguments; nothing connects here."""

from rulestream.sources.connectors import document_store_options, kafka_options


def test_kafka_options_with_sasl():
    # Made-up broker address and credentials, for the test only.
    opts = kafka_options("broker.example:9092", "insurance.applications", username="u", password="p", max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "insurance.applications" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="u" password="p"' in opts["kafka.sasl.jaas.config"]
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_kafka_options_without_credentials():
    opts = kafka_options("localhost:9092", "t")
    assert "kafka.security.protocol" not in opts


def test_document_store_upserts_on_document_key():
    # Made-up connection string, for the test only.
    opts = document_store_options("mongodb://db.example", "insurance", "priced")
    assert opts["idFieldList"] == "_id" and opts["operationType"] == "replace"
