"""Attack forensics: requests carrying SQL-injection signatures and what their senders did.

Signatures are matched with ``contains`` on the undecoded request, case-sensitively, so
``%`` and ``_`` are ordinary characters and ``1%3D1`` is not ``1=1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import logline as L
from tallyspark.operators.geo import NOT_FOUND, geolocate_ips
from tallyspark.operators.joins import broadcast_if_small
from tallyspark.session import stored

# Default SQL-injection signatures searched for in requests.
DEFAULT_SIGNATURES = [
    "CHAR(45,120,49,50,45,81,45)",
    "1=1",
    "drop",
    "%20order%20by%20%22as%20/",
    "%20%22x%22=%22x",
]


def _signature_hits(hits: DataFrame, signatures: list[str], exclude_ips=()) -> DataFrame:
    """One row per (hit, signature it carries), keeping ``ts`` for ordering.

    When the hits still carry their raw ``line``, lines holding no signature at all are
    dropped first: a request is part of its line, so no match is lost, and the test
    reaches below the log parse, which then runs on candidate lines only.
    """
    if "line" in hits.columns:
        candidate = F.lit(False)
        for sig in signatures:
            candidate = candidate | F.col("line").contains(sig)
        hits = hits.where(candidate)
    if exclude_ips:
        hits = hits.where(~F.col("ip").isin(list(exclude_ips)))
    carried = F.array_compact(F.array(*[
        F.when(F.col("request").contains(sig), F.lit(sig)) for sig in signatures
    ]))
    return hits.select("ip", "ts", "datetime", "request", F.explode(carried).alias("signature"))


def scan_signatures(hits: DataFrame, signatures: list[str] | None = None, exclude_ips=()) -> DataFrame:
    """Requests carrying signatures: ``signature, ip, datetime, request``, one row per hit and signature."""
    found = _signature_hits(hits, signatures or DEFAULT_SIGNATURES, exclude_ips)
    return found.select("signature", "ip", "datetime", "request")


def attack_summary(hits: DataFrame, signatures: list[str] | None = None) -> DataFrame:
    """Per signature and sender: ``hits`` and the datetimes of the first and last attempt."""
    found = _signature_hits(hits, signatures or DEFAULT_SIGNATURES)
    keyed = found.select("signature", "ip", L.instant_text_key(F.col("ts"), F.col("datetime")).alias("_key"))
    return keyed.groupBy("signature", "ip").agg(
        F.count(F.lit(1)).alias("hits"),
        L.text_of_instant_key(F.min("_key")).alias("first_datetime"),
        L.text_of_instant_key(F.max("_key")).alias("last_datetime"),
    )


def attacker_hits(hits: DataFrame, signature: str) -> DataFrame:
    """Hits of the clients that sent ``signature`` at least once, whose request lacks it.

    Finding the attackers first tests the raw line for the signature (a request is part
    of its line, so this drops no attacker), which reaches below the log parse and leaves
    only candidate lines to parse. The attacker set, one row per address, is stored in the
    shared folder, counted there, and broadcast if it is small, so the hits are never shuffled by address and a busy attacker is
    not gathered into one task.
    """
    carries = F.col("request").contains(signature)
    attackers = hits.where(F.col("line").contains(signature) & carries).select("ip").distinct()
    return hits.join(broadcast_if_small(stored(attackers, "attackers")), "ip", "left_semi").where(~carries)


def attacker_requests(hits: DataFrame, signature: str = DEFAULT_SIGNATURES[0], grouped: bool = True) -> DataFrame:
    """Other requests of the attackers: grouped ``ip, request, hits`` or per hit ``ip, datetime, request``."""
    other = attacker_hits(hits, signature)
    if grouped:
        return other.groupBy("ip", "request").agg(F.count(F.lit(1)).alias("hits"))
    return other.select("ip", "datetime", "request")


def attacker_distinct_requests(hits: DataFrame, signature: str = DEFAULT_SIGNATURES[0]) -> DataFrame:
    """Number of distinct non-signature request texts per attacking client: ``ip, requests``."""
    return (
        attacker_requests(hits, signature, grouped=True)
        .groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    )


def attacks_by_country(hits: DataFrame, geo_blocks: DataFrame, signatures: list[str] | None = None) -> DataFrame:
    """Injection attempts per signature and country (``n/a`` when unknown): ``hits`` and distinct ``clients``.

    Attempts are counted per (signature, address) before the country lookup, and only
    the attacking addresses are geolocated, with their counts carried along.
    """
    per_sender = (
        _signature_hits(hits, signatures or DEFAULT_SIGNATURES)
        .groupBy("signature", "ip").agg(F.count(F.lit(1)).alias("hits"))
    )
    located = geolocate_ips(per_sender, geo_blocks, ("signature", "hits"), how="left").withColumn(
        "country", F.coalesce(F.col("country"), F.lit(NOT_FOUND))
    )
    return located.groupBy("signature", "country").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("clients")
    )
