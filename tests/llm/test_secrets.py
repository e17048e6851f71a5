"""Credentials inside URLs. All of them are made up for the test."""

from __future__ import annotations

from marketlens.llm import secrets


def test_passwords_in_urls_are_linked_to_their_host(spark):
    weak = "Zx81Kd93Lq02Mw75Rt46Yb"
    texts = {
        f"see postgres://bob:{weak}@db.example.org:5432/main": [weak],
        f"amqp://bob:{weak}!x@mq.example.org user=bob": [f"{weak}!x"],
        "redis://:hunter22@cache.example.org": ["hunter22"],
        f"https://{weak}@git.example.org/a.git": [weak],
        f"https://example.org/{weak}/page": [],
        f"https://example.org:443/a:{weak}@b": [],
        "ssh://git@example.org/a.git": [],
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {list(texts)[r.doc_id]: r.secrets for r in secrets.find_secrets(table).collect()}
    assert {text: [text[s.start : s.end] for s in some] for text, some in found.items()} == texts
    assert {s.kind for some in found.values() for s in some} == {"linked"}
