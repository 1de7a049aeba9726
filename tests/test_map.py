"""Map queries compared with plain Python over the first delivery of every status."""

import json
import math
from collections import Counter, defaultdict

import pytest

from postlens.plans import approx, cells, samples, text
from postlens.sources import tables

#: Digits of a geohash.
DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"


def cell_of(lat, lon, chars=3):
    """Halve longitude and latitude in turn; a point on an edge belongs to the lower half."""
    spans, code = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for k in range(5 * chars):
        span, value = spans[k % 2], (lon, lat)[k % 2]
        middle = sum(span) / 2
        code = 2 * code + (value > middle)
        span[value <= middle] = middle
    return "".join(DIGITS[code >> 5 * k & 31] for k in reversed(range(chars)))


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def located(spark, folder):
    """``status_id: (cell, row)`` of every status whose geotag can be placed."""
    kept = {}
    for row in tables.statuses(spark, folder).orderBy("received_at").collect():
        kept.setdefault(row.status_id, row)
    placed = lambda geo: geo and None not in (geo.lat, geo.lon) and not math.isnan(geo.lat + geo.lon)
    return {k: (cell_of(row.geo.lat, row.geo.lon), row) for k, row in kept.items() if placed(row.geo)}


def test_cell_word_counts(spark, folder, located):
    expected = Counter((located[r.status_id][0], r.word) for r in text.status_tokens(spark, folder).collect() if r.status_id in located)
    assert {(r.cell, r.word): r["count"] for r in cells.cell_word_counts(spark, folder).collect()} == expected


def test_emoji_by_cell(spark, folder, located):
    used = defaultdict(Counter)
    for cell, row in located.values():
        used[cell].update({c for c in row.text or "" if 0x1F000 <= ord(c) <= 0x1FFFF})
    expected = {
        (cell, emoji): (n, rank)
        for cell, counts in used.items()
        for rank, (emoji, n) in enumerate(sorted(counts.items(), key=lambda e: (-e[1], e[0])), 1)
    }
    assert {(r.cell, r.emoji): (r.posts, r.rank) for r in cells.emoji_by_cell(spark, folder).collect()} == expected


def test_distinct_users_by_cell_are_exact_for_few(spark, folder, located):
    users = defaultdict(set)
    for cell, row in located.values():
        users[cell].add(row.user_id)
    got = {r.cell: r.users for r in approx.approx_distinct_users_by_cell(spark, folder).collect()}
    assert got == {cell: len(of_cell) for cell, of_cell in users.items()}


def test_featured_cell_polygon_surrounds_its_post(spark, folder, located):
    rows = samples.featured_cell_polygon(spark, folder).collect()
    windows = {int(row.created_at.timestamp()) // 10 for _, row in located.values()}
    assert {int(r.window_start.timestamp()) // 10 for r in rows} == windows
    for r in rows:
        cell, post = located[r.status_id]
        feature = json.loads(r.feature)
        lons, lats = zip(*feature["geometry"]["coordinates"][0])
        assert r.cell == cell and feature["properties"]["id"] == str(r.status_id)
        assert min(lats) <= post.geo.lat <= max(lats) and min(lons) <= post.geo.lon <= max(lons)


def test_area_cover_int_names_the_same_cells(spark, folder):
    spelled = lambda code: "".join(DIGITS[code >> 5 * k & 31] for k in reversed(range(4)))
    got = {(r.area_id, spelled(r.cell_int)) for r in cells.area_cover_int(spark, folder, 20).collect()}
    assert got == {(r.area_id, r.cell) for r in cells.area_cover(spark, folder, 4).collect()}


def halved_box(key, bits):
    """Latitude and longitude range of an integer cell key, by halving: the first bit and every other one is longitude."""
    lat, lon = [-90.0, 90.0], [-180.0, 180.0]
    for k in range(bits):
        side = lat if k % 2 else lon
        side[1 - (key >> (bits - 1 - k) & 1)] = sum(side) / 2
    return lat[0], lon[0], lat[1], lon[1]


def test_boxes_of_integer_keys(spark, folder):
    rows = cells.cell_bounds_int(spark, folder).collect()
    assert rows
    for r in rows:
        assert (r.min_lat, r.min_lon, r.max_lat, r.max_lon) == pytest.approx(halved_box(r.cell_int, r.bits), abs=1e-9)


def test_centres_of_cells(spark, folder):
    rows = cells.cell_centres(spark, folder).collect()
    assert rows and sum(r.posts for r in rows) == samples.geotagged_statuses(spark, folder).count()
    for r in rows:
        key = 0
        for letter in r.cell:
            key = key << 5 | DIGITS.index(letter)
        low_lat, low_lon, high_lat, high_lon = halved_box(key, 25)
        expected = (low_lat + high_lat) / 2, (low_lon + high_lon) / 2, (high_lat - low_lat) / 2, (high_lon - low_lon) / 2
        assert (r.lat, r.lon, r.lat_err, r.lon_err) == pytest.approx(expected, abs=1e-9)
