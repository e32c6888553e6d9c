"""Longest-prefix geolocation against a brute-force check with Python's ipaddress."""

import ipaddress
import random

from tallyspark.operators import geo


def test_geolocation_matches_brute_force(spark):
    rng = random.Random(7)
    blocks = []
    for _ in range(300):
        length = rng.choice([8, 9, 12, 16, 20, 24, 32])
        addr = ipaddress.IPv4Address(rng.getrandbits(32) & 0xF0FFFFFF)
        blocks.append((f"{addr}/{length}", rng.randrange(5)))
    blocks += [("10.0.0.0/0", 1), ("256.1.1.1/8", 1), ("1.2.3/24", 1), (" 1.2.3.4/8", 1), ("9.9.9.9/33", 1)]
    locations = [(i, f"C{i}" if i else "") for i in range(4)]  # id 4 has no location
    ips = [str(ipaddress.IPv4Address(rng.getrandbits(32))) for _ in range(400)]
    ips += [b.split("/")[0] for b, _ in blocks[:100]] + ["2001:db8::1", "host.example", "1.2.3.256"]

    names = dict(locations)
    nets = {}
    for net, gid in blocks:
        try:
            if net != net.strip() or int(net.split("/")[1]) < 1:
                continue
            n = ipaddress.IPv4Network(net, strict=False)
        except ValueError:
            continue
        if gid in names:
            key = (n.prefixlen, int(n.network_address) >> (32 - n.prefixlen))
            nets[key] = max(nets.get(key, names[gid]), names[gid])
    expected = {}
    for ip in set(ips):
        try:
            value = int(ipaddress.IPv4Address(ip))
        except ValueError:
            continue
        for length in range(32, 0, -1):
            if (length, value >> (32 - length)) in nets:
                expected[ip] = nets[(length, value >> (32 - length))]
                break

    block_df = spark.createDataFrame(blocks, "network string, geoname_id bigint")
    loc_df = spark.createDataFrame(locations, "geoname_id bigint, country_name string")
    table = geo.build_geo_blocks(block_df, loc_df)
    clients = spark.createDataFrame([(i,) for i in set(ips)], "ip string")
    for bound in (1_000_000, 0):  # with the block table broadcast, and without
        got = {r["ip"]: r["country"] for r in geo.geolocate_ips(clients, table, max_broadcast_rows=bound).collect()}
        assert got == expected
        every = geo.geolocate_ips(clients, table, max_broadcast_rows=bound, how="left").collect()
        assert {r["ip"]: r["country"] for r in every if r["located"]} == expected
        assert sorted(r["ip"] for r in every) == sorted(set(ips))


# Requests made up for the test: one client in a nested block, one in the outer block, two in none.
HITS = [("10.1.2.3", "a", "x"), ("10.1.2.3", "b", "x"), ("10.9.9.9", "c", "x"), ("11.0.0.1", "d", "x"), (None, "e", "x")]
BLOCKS = [(8, 10, "Outer"), (16, 2561, "Inner"), (8, 12, "")]


def test_hits_get_the_country_of_the_longest_block(spark):
    hits = spark.createDataFrame(HITS, "ip string, line string, agent string")
    blocks = spark.createDataFrame(BLOCKS, "prefix_len int, prefix bigint, country string")
    for bound in (10, 0):
        got = {r["line"]: r["country"] for r in geo.geolocate_hits(hits, blocks, max_broadcast_rows=bound).collect()}
        assert got == {"a": "Inner", "b": "Inner", "c": "Outer", "d": "n/a", "e": "n/a"}
        inner = geo.geolocate_hits(hits, blocks, "inner", max_broadcast_rows=bound)
        assert sorted(r["line"] for r in inner.collect()) == ["a", "b", "c"]


def test_audit_of_located_traffic(spark):
    hits = spark.createDataFrame(HITS, "ip string, line string, agent string")
    blocks = spark.createDataFrame(BLOCKS, "prefix_len int, prefix bigint, country string")
    assert tuple(geo.join_audit(hits, blocks).first()) == (5, 2, 2)
    assert tuple(geo.join_audit(hits.limit(0), blocks).first()) == (0, 0, 0)
    assert tuple(geo.join_audit(hits, blocks.limit(0)).first()) == (5, 0, 5)


def test_skew_split_join_equals_plain_join(spark):
    from pyspark.sql import functions as F

    from tallyspark.operators.joins import skew_split_join

    facts = spark.createDataFrame(
        [("hot", f"l{i}") for i in range(200)] + [("warm", f"w{i}") for i in range(15)] + [("cold", "c"), ("none", "n")],
        "ip string, line string",
    )
    lookup = spark.createDataFrame([("hot", "H"), ("warm", "W"), ("cold", "C")], "ip string, country string")
    counts = facts.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    for how in ("left", "inner"):
        split = skew_split_join(facts, lookup, "ip", counts, how, rows_per_key=10)
        plain = facts.join(lookup, "ip", how)
        assert sorted(map(tuple, split.select("ip", "line", "country").collect())) == sorted(
            map(tuple, plain.select("ip", "line", "country").collect()))
