"""Round trips of every writer and reader with awkward values."""

from __future__ import annotations

import os
import tempfile

import pytest

from terrapulse.plans.exports import load_report_file, write_stacked_report
from terrapulse.sources import json_docs, mapping_file, records, tsv

AWKWARD = [
    "plain", 'say "hi"', "a\\b", 'q"\\z', "São Tomé", "  padded  ", "tab\there", "", '"', "\\", "x\\\"y",
    "é", "🙂", "\\N", '""', "a\\\\b", " ", "\\t", "line\nbreak", "cr\rhere",
]


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="terrapulse-io-")


def test_escaped_tsv_round_trip(spark):
    rows = [(v, i) for i, v in enumerate(AWKWARD)] + [(None, 99)]
    df = spark.createDataFrame(rows, "location string, users_count bigint")
    path = os.path.join(_scratch(), "t")
    tsv.write_tsv(df, path)
    back = tsv.read_tsv(spark, path, "location string, users_count bigint")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_tsv_reader_fails_on_wrong_width(spark):
    path = os.path.join(_scratch(), "bad")
    spark.createDataFrame([("a\tb",), ("c",)], "value string").write.text(path)
    with pytest.raises(Exception):
        tsv.read_tsv(spark, path, "a string, b string").collect()


def test_mapping_file_round_trip(spark):
    rows = [(v, "C" + v) for v in AWKWARD if "\n" not in v and "\r" not in v]
    rows += [("multi\nline", "X")]
    df = spark.createDataFrame(rows, "location string, country string")
    path = os.path.join(_scratch(), "m")
    mapping_file.write_mappings(df, path)
    back = mapping_file.read_mappings(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_last_tab_reader_splits_at_the_last_tab_and_halves_backslashes(spark):
    rows = [("a\tb", "X"), ("c\\d", "Y"), ("plain", "Z")]
    path = os.path.join(_scratch(), "m")
    mapping_file.write_mappings(spark.createDataFrame(rows, "location string, country string"), path)
    back = mapping_file.read_mappings_last_tab(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_last_tab_reader_fails_on_a_line_without_tab(spark):
    path = os.path.join(_scratch(), "m")
    spark.createDataFrame([('"a"\t"b"',), ("no tab",)], "value string").write.text(path)
    with pytest.raises(Exception):
        mapping_file.read_mappings_last_tab(spark, path).collect()


def test_record_file_round_trip(spark):
    rows = [(1, "Norway"), (2, None), (3, "São Tomé"), (3, "São Tomé")]
    path = os.path.join(_scratch(), "r")
    records.write_record_file(spark.createDataFrame(rows, "id bigint, country string"), path)
    back = records.typed_by_position(records.read_record_file(spark, path), [("id", "bigint"), ("country", "string")])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_record_width_check_fails_in_strict_mode(spark):
    df = spark.createDataFrame([("1\x01a",), ("2\x01b\x01c",)], "record string")
    with pytest.raises(Exception):
        records.typed_by_position(df, [("id", "bigint"), ("country", "string")]).collect()
    lenient = records.typed_by_position(df, [("id", "bigint"), ("country", "string")], strict=False)
    assert [tuple(r) for r in lenient.collect()] == [(1, "a")]


def test_gazetteer_document_round_trip(spark):
    rows = [
        (1, ["B"], [], ["Bé"], [], ["x"]),
        (0, ["A", "A2"], ["Cap"], ["Ä"], ["Kap"], ["y", "z"]),
    ]
    df = spark.createDataFrame(
        rows,
        "country_ord long, country_exonyms array<string>, capital_exonyms array<string>, "
        "country_endonyms array<string>, capital_endonyms array<string>, languages array<string>",
    )
    path = os.path.join(_scratch(), "g")
    json_docs.write_gazetteer(df, path)
    assert len([f for f in os.listdir(path) if f.endswith(".json")]) == 1
    back = json_docs.read_gazetteer(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_gazetteer_reader_fails_on_a_missing_list(spark):
    path = os.path.join(_scratch(), "g")
    os.makedirs(path)
    with open(os.path.join(path, "doc.json"), "w") as f:
        f.write('{"country_infos": [{"country_exonyms": ["A"]}]}')
    with pytest.raises(Exception):
        json_docs.read_gazetteer(spark, path).collect()


def test_token_document_keeps_empty_tiers(spark):
    rows = [("A", 0, 0, "a"), ("A", 0, 3, "aa"), ("B", 1, 5, "bb")]
    df = spark.createDataFrame(rows, "country string, country_ord long, tier int, token string")
    path = os.path.join(_scratch(), "tok")
    json_docs.write_tokens(df, path)
    back = json_docs.read_tokens(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_report_file_last_line_wins(spark):
    schema = "country string, year int, quarter int, count bigint"
    first = spark.createDataFrame([("A", 2020, 1, 5), ("B", 2020, 2, 1)], schema)
    second = spark.createDataFrame([("A", 2020, 1, 9)], schema)
    path = os.path.join(_scratch(), "rep")
    write_stacked_report([first, second], path)
    got = sorted(map(tuple, load_report_file(spark, path).collect()))
    assert got == [("A", 2020, 1, 9), ("B", 2020, 2, 1)]


def test_single_report_file_refuses_to_overwrite(spark):
    df = spark.createDataFrame([("B", 2020, 1, 1), ("A", None, None, 2), ("A", 2019, 4, 3)], "country string, year int, quarter int, count bigint")
    path = os.path.join(_scratch(), "rep")
    tsv.write_report(df, path, ["country", "year", "quarter"])
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as f:
        assert f.read().splitlines() == ["A\t\\N\t\\N\t2", "A\t2019\t4\t3", "B\t2020\t1\t1"]
    with pytest.raises(Exception):
        tsv.write_report(df, path, ["country", "year", "quarter"])


def test_location_export_parts_hold_the_global_order(spark, sf001):
    from terrapulse.plans.exports import location_frequency_export

    out = _scratch()
    # Keep the ranges apart: merging small ones would leave a single part.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        location_frequency_export(spark, sf001, out_dir=out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folder = f"{out}/location_counts"
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(parts) > 1
    lines = []
    for name in parts:
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    counts = [int(line.rsplit("\t", 1)[1]) for line in lines]
    assert counts == sorted(counts, reverse=True)
    df = spark.read.parquet(f"{sf001}/site_users.parquet")
    assert len(lines) == df.select("location").distinct().count()


def test_unusual_text_survives_the_mapping_file(spark, tmp_path):
    from terrapulse.sources.mapping_file import read_mappings, read_mappings_last_tab, write_mappings

    # Made-up places with separators and control characters that readers tend to lose.
    rows = [("\u0000", "A"), ("\\", "B"), ("a\u0085b", "C"), ("a b", "D"), ("", "E")]
    write_mappings(spark.createDataFrame(rows, "location string, country string"), f"{tmp_path}/m")
    assert sorted(map(tuple, read_mappings(spark, f"{tmp_path}/m").collect())) == sorted(rows)
    by_line = {r["country"]: r["location"] for r in read_mappings_last_tab(spark, f"{tmp_path}/m").collect()}
    assert by_line["C"] == "a\u0085b" and by_line["D"] == "a b"


def test_one_file_reports_are_in_order(spark, tmp_path):
    from terrapulse.sources.tsv import write_report

    rows = [(f"c{i * 7919 % 500:03d}", i) for i in range(500)]
    write_report(spark.createDataFrame(rows, "country string, n int").repartition(8), f"{tmp_path}/r", ["country"])
    lines = [line for f in (tmp_path / "r").glob("part-*") for line in f.read_text().splitlines()]
    assert len(lines) == 500 and lines == sorted(lines)


def test_city_file_keeps_odd_text(spark, tmp_path):
    from terrapulse.sources.cities import read_cities

    # A made-up record with every character that needs quoting.
    (tmp_path / "c.csv").write_text(
        'city,city_ascii,lat,lng,country,iso2,iso3,admin_name,capital,population,id\n'
        '" A, ""b""\\\n c ","","1.5","-2","X","","XX","","","","7"\n'
    )
    assert [tuple(r) for r in read_cities(spark, f"{tmp_path}/c.csv").collect()] == [
        (' A, "b"\\\n c ', "", 1.5, -2.0, "X", "", "XX", "", None, None, 7)
    ]
