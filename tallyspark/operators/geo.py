"""IP geolocation by longest-prefix match, and traffic by country.

The match is an equi-join, never a range join: an address is looked up with its prefix at
each of the (at most 32) prefix lengths that occur in the block table, and the longest
matching length wins. Reports by country first reduce the hits to counts per address, so
the hot crawler address becomes one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import logline as L
from tallyspark.operators.joins import DEFAULT_BROADCAST_ROWS, DEFAULT_ROWS_PER_KEY, lookup_join, skew_split_join
from tallyspark.operators.logs import filter_hits
from tallyspark.operators.topk import top_by_count, top_k

_OCTETS = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
NOT_FOUND = "n/a"


def ipv4_to_long(address: Column) -> Column:
    """Dotted IPv4 text (four decimal octets 0-255) as an unsigned 32-bit number, else NULL."""
    octets = F.split(address, r"\.", -1)
    values = [F.get(octets, i).try_cast("bigint") for i in range(4)]
    in_range = F.greatest(*values) <= 255
    number = (values[0] * 16777216) + (values[1] * 65536) + (values[2] * 256) + values[3]
    return F.when(address.rlike(rf"^{_OCTETS}\z") & in_range, number)


def build_geo_blocks(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Lookup ``prefix_len, prefix, country`` from CIDR blocks and their locations.

    A block is usable when its network reads ``a.b.c.d/n`` (octets 0-255, n from 1 to 32)
    and its ``geoname_id`` names a location. Bits past the length are ignored. Where
    several blocks share a prefix, the greatest country name is kept, so duplicates never
    multiply facts.
    """
    network = F.col("network")
    pieces = F.split(network, "/", -1)
    length = F.get(pieces, 1).try_cast("int")
    address = ipv4_to_long(F.get(pieces, 0))
    usable = network.rlike(rf"^{_OCTETS}/[0-9]{{1,2}}\z") & length.between(1, 32) & address.isNotNull()
    parsed = blocks.where(usable & F.col("geoname_id").isNotNull()).select(
        length.alias("prefix_len"),
        F.call_function("shiftright", address, F.lit(32) - length).alias("prefix"),
        F.col("geoname_id"),
    )
    names = locations.select("geoname_id", F.col("country_name").alias("country"))
    return (
        lookup_join(parsed, names, "geoname_id", "inner", max_broadcast_rows=DEFAULT_BROADCAST_ROWS)
        .groupBy("prefix_len", "prefix")
        .agg(F.max("country").alias("country"))
    )


def _block_key(prefix_len: Column, prefix: Column) -> Column:
    """One bigint per block, ordered by prefix length first: ``prefix_len * 2^32 + prefix``."""
    return prefix_len.cast("bigint") * F.lit(1 << 32) + prefix


def _block_profile(geo_blocks: DataFrame) -> tuple[int, list[int]]:
    """Number of blocks and the prefix lengths in use (at most 32), read by one small job."""
    profile = geo_blocks.agg(
        F.count(F.lit(1)).alias("rows"), F.collect_set("prefix_len").alias("lengths")
    ).first()
    return profile["rows"], sorted(profile["lengths"], reverse=True)


def _prefix_key(address: Column, length: Column) -> Column:
    """Key of the block of ``length`` bits that holds ``address``."""
    return _block_key(length, F.call_function("shiftright", address, F.lit(32) - length))


def _locate_in_place(rows: DataFrame, geo_blocks: DataFrame, lengths: list[int]) -> DataFrame:
    """``rows`` with ``country`` and ``located``, by one broadcast join per prefix length in use.

    The rows stay where they are: no shuffle, no aggregate, whatever the skew of ``ip``.
    All joins use the same broadcast table. The longest length that matches wins.
    """
    key = _block_key(F.col("prefix_len"), F.col("prefix"))
    out = rows.withColumn("_addr", ipv4_to_long(F.col("ip")))
    for n in lengths:
        blocks = geo_blocks.select(key.alias("_key"), F.struct("country").alias(f"_match{n}"))
        out = out.withColumn("_key", _prefix_key(F.col("_addr"), F.lit(n))).join(F.broadcast(blocks), "_key", "left").drop("_key")
    match = F.coalesce(*[F.col(f"_match{n}") for n in lengths])
    return out.select(*rows.columns, match["country"].alias("country"), match.isNotNull().alias("located"))


def geolocate_ips(ips: DataFrame, geo_blocks: DataFrame, carry: tuple[str, ...] = (),
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, how: str = "inner") -> DataFrame:
    """Country of each IPv4 text in ``ips.ip`` by longest matching prefix.

    ``ips`` should hold each address (with its ``carry`` columns, which are passed through)
    once, for example a per-address aggregate. A small job counts the block table. Within
    the bound it is broadcast and the addresses are not shuffled. Beyond it, each address is
    paired with one prefix per length in use and joined on the block key, and the longest
    match is the maximum of that key, a hash aggregate.
    Output: ``ip, country`` and the carried columns. ``inner`` drops addresses without a
    block; ``left`` keeps them and adds ``located``, whether a block was found.
    """
    rows, lengths = _block_profile(geo_blocks)
    wanted = ips.select("ip", *carry)
    if not lengths:
        found = wanted.select("*", F.lit(None).cast("string").alias("country"), F.lit(False).alias("located"))
    elif rows <= max_broadcast_rows:
        found = _locate_in_place(wanted, geo_blocks, lengths)
    else:
        keyed = geo_blocks.select(_block_key(F.col("prefix_len"), F.col("prefix")).alias("_key"), "country")
        candidates = (
            wanted.withColumn("_addr", ipv4_to_long(F.col("ip")))
            .withColumn("_len", F.explode(F.array(*[F.lit(n) for n in lengths])))
            .select("ip", *carry, _prefix_key(F.col("_addr"), F.col("_len")).alias("_key"))
        )
        matched = candidates.join(keyed.select("_key", F.col("_key").alias("_best")), "_key", how)
        best = matched.groupBy("ip", *carry).agg(F.max("_best").alias("_key"))
        found = best.join(keyed, "_key", how).withColumn("located", F.col("_key").isNotNull())
    if how == "left":
        return found.select("ip", "country", *carry, "located")
    return found.where("located").select("ip", "country", *carry)


def client_ip_country(hits: DataFrame, geo_blocks: DataFrame) -> DataFrame:
    """Country of every distinct client address among ``hits``."""
    return geolocate_ips(hits.select("ip").distinct(), geo_blocks)


def geolocate_hits(hits: DataFrame, geo_blocks: DataFrame, how: str = "left",
                   rows_per_key: int = DEFAULT_ROWS_PER_KEY, countries: Column | None = None,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hits with ``country``: ``left`` gives ``n/a`` to unmatched hits, ``inner`` drops them.

    ``countries`` optionally limits the countries that count as a match (for example to
    non-empty ones). A block table within ``max_broadcast_rows`` is broadcast, and the hits
    are neither shuffled nor read twice. Beyond that, addresses are counted and geolocated
    once each and the hits join that one-row-per-address lookup, with hot addresses (one
    crawler can send a tenth of all hits) split over several tasks; see ``skew_split_join``.
    """
    rows, lengths = _block_profile(geo_blocks)
    if lengths and rows <= max_broadcast_rows:
        found = _locate_in_place(hits, geo_blocks, lengths)
        matches = F.col("located") if countries is None else F.col("located") & countries
        joined = found.where(matches) if how == "inner" else found.withColumn("country", F.when(matches, F.col("country")))
        joined = joined.drop("located")
    else:
        located = geolocate_ips(_per_ip(hits), geo_blocks, ("hits",), max_broadcast_rows)
        lookup = located.select("ip", "country")
        if countries is not None:
            lookup = lookup.where(countries)
        joined = skew_split_join(hits, lookup, "ip", located.select("ip", F.col("hits").alias("n")), how, rows_per_key)
    if how == "left":
        joined = joined.withColumn("country", F.coalesce(F.col("country"), F.lit(NOT_FOUND)))
    return joined


def _per_ip(hits: DataFrame) -> DataFrame:
    """Hits and bot hits per client address: the skew-free input of every country report."""
    return hits.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(L.agent_is_bot(F.col("agent"))).alias("bot_hits")
    )


def located_counts(hits: DataFrame, geo_blocks: DataFrame) -> DataFrame:
    """``ip, country, hits, bot_hits`` for every client address with a country.

    Hits are counted per address first (the hot crawler becomes one row), then those
    rows are geolocated with their counts carried along: one scan, one shuffle on ``ip``.
    """
    return geolocate_ips(_per_ip(hits), geo_blocks, carry=("hits", "bot_hits"))


def hits_by_country(hits: DataFrame, geo_blocks: DataFrame) -> DataFrame:
    """Hits per country; unmatched hits dropped, the empty country kept: ``country, hits``."""
    return located_counts(hits, geo_blocks).groupBy("country").agg(F.sum("hits").alias("hits"))


def top_countries(hits: DataFrame, geo_blocks: DataFrame, k: int = 10) -> DataFrame:
    """Countries with the most hits, ties by country descending."""
    return top_by_count(hits_by_country(hits, geo_blocks), "hits", "country", k)


def page_hits_by_country(hits: DataFrame, geo_blocks: DataFrame, page: str = "Main_Page",
                         k: int | None = None) -> DataFrame:
    """Countries ranked by hits on one title-first page; the empty country is dropped."""
    by_country = (
        located_counts(filter_hits(hits, page=page), geo_blocks)
        .where(F.col("country") != "")
        .groupBy("country").agg(F.sum("hits").alias("hits"))
    )
    return top_by_count(by_country, "hits", "country", k)


def first_geolocated_hits(hits: DataFrame, geo_blocks: DataFrame, page: str = "Main_Page", k: int = 50) -> DataFrame:
    """Earliest ``k`` hits on ``page`` with a non-empty country: ``datetime, country, line``.

    Only the addresses that requested the page are geolocated.
    """
    on_page = filter_hits(hits, page=page)
    picked = geolocate_hits(on_page, geo_blocks, "inner", countries=F.col("country") != "")
    ordered = top_k(picked.select("ts", "datetime", "country", "line"), k,
                    F.col("ts").asc(), F.col("country").asc(), F.col("line").asc())
    return ordered.select("datetime", "country", "line")


def join_audit(hits: DataFrame, geo_blocks: DataFrame) -> DataFrame:
    """How much of the traffic the lookup covers: ``fact_rows, dimension_rows, unmatched_rows``.

    These are all hits, client addresses with a country, and hits of other clients. Hits are
    counted per address first; the three figures are sums over these rows.
    """
    clients = geolocate_ips(hits.groupBy("ip").agg(F.count(F.lit(1)).alias("hits")), geo_blocks, ("hits",), how="left")
    unmatched = F.when(~F.col("located"), F.col("hits"))
    return clients.agg(
        F.coalesce(F.sum("hits"), F.lit(0)).alias("fact_rows"),
        F.count_if("located").alias("dimension_rows"),
        F.coalesce(F.sum(unmatched), F.lit(0)).alias("unmatched_rows"),
    )


def bot_hits_by_country(hits: DataFrame, geo_blocks: DataFrame) -> DataFrame:
    """Total and bot hits per country (matched hits only, empty country kept)."""
    return located_counts(hits, geo_blocks).groupBy("country").agg(
        F.sum("hits").alias("hits"), F.sum("bot_hits").alias("bot_hits")
    )


def top_clients_geolocated(hits: DataFrame, geo_blocks: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` busiest clients with their countries; clients without one are dropped.

    Only the k chosen addresses are geolocated.
    """
    from tallyspark.operators.traffic import top_ips

    return geolocate_ips(top_ips(hits, k), geo_blocks, carry=("hits",)).select("ip", "hits", "country")
