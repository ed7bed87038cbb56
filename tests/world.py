"""Small synthetic test tables that cover as many edge cases as possible.

Positions lie on a 20 m grid and timestamps on a 30 s grid, so values often fall exactly on a
radius, cell boundary or time threshold. The data includes co-located points, duplicates, nulls and
deliberately malformed lines.
"""

from __future__ import annotations

import math
import random
from datetime import datetime

from tests.support import MONDAY, at
from trailgrid.city import CITY_BOX, CITY_CENTRE, QUADRANT_SPLIT

_TOWN_CENTRES = [
    (-322400.0, 4463400.0),
    (-324300.0, 4461400.0),
    (-339220.0, 4444725.0),
    (0.0, 0.0),
]
# Start times near a daylight-saving gap, season and year boundaries, and a weekend.
_START_TIMES = [
    MONDAY,
    MONDAY,
    datetime(2008, 3, 9, 1, 50),
    datetime(2009, 6, 30, 23, 40),
    datetime(2008, 12, 31, 23, 30),
    datetime(2009, 1, 31, 23, 50),
    datetime(1969, 12, 31, 23, 45),
]
_TAGS = [
    "amenity=restaurant;name=Twin",
    " Name = twin ; AMENITY = Cafe;amenity=bar;amenity=bar",
    'name=The "Best", really;restaurant=no',
    "name=Restaurant;=x;y=;free text",
    "name=;name=a=b;note=back\\slash",
    "amenity=restaurant;name=北京",
    "",
    None,
]
_MALFORMED_LINES = [
    None,
    "",
    "   ",
    "id,oid,x,y,time",
    '1,"2,3,4',
    "7.5,1,2,3",
    "1,2,3,4,5,6",
    "1,a,NaN,4",
]
_INVALID_POSITIONS = [(None, None), (math.nan, 1.0), (1.0, math.inf), (-math.inf, None)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    fixes, pois = _fixes(rng), _pois(rng)
    return {
        "fixes": fixes,
        "pois": pois,
        "fix_lines": _generate_fix_lines(
            rng, rng.sample(fixes, 200) + _generate_random_walks(rng, first_id=30)
        ),
        "poi_lines": _generate_poi_lines(rng.sample(pois, 50) + _pois(rng)[30:]),
        "trip_labels": [
            (1, 1, " Walk"),
            (1, 1, "walk"),
            (2, 2, "bus"),
            (2, 2, "car"),
            (3, 3, None),
        ],
        "search_boxes": _generate_search_boxes(rng),
        "geofences": _generate_geofences(),
        "districts": _generate_districts(),
    }


def _random_point_near(
    rng: random.Random, centre: tuple[float, float], max_steps: int
) -> tuple[float, float]:
    return tuple(coord + 20 * rng.randint(-max_steps, max_steps) for coord in centre)


def _generate_random_walks(rng: random.Random, first_id: int) -> list[tuple]:
    rows = []
    for walk_index in range(40):
        position = _random_point_near(rng, rng.choice(_TOWN_CENTRES), 10)
        ts = rng.choice(_START_TIMES)
        for _ in range(rng.choice([1, 2, 12, 25, 60])):
            rows.append((first_id + walk_index % 37, walk_index % 9, *position, ts))
            position = _random_point_near(
                rng, position, rng.choice([0, 1, 1, 4, 4, 4, 12])
            )
            ts = at(rng.choice([0, 30, 30, 60, 60, 60, 300, 1200, 1230, 7200]), ts)
    return rows


def _fixes(rng: random.Random) -> list[tuple]:
    rows = _generate_random_walks(rng, first_id=0)
    x, y = _TOWN_CENTRES[0]
    for oid in range(20, 27):
        minutes = range(rng.randint(0, 6), rng.randint(22, 36))
        outlier_minutes = {rng.choice(minutes)} if oid % 3 == 0 else set()
        rows += [
            (
                oid + 100,
                oid,
                x + 200 * m,
                y + 80 * (oid % 4) + 9000 * (m in outlier_minutes),
                at(60 * m),
            )
            for m in minutes
        ]
    rows += [(200, 1, x, y, at(30 * i)) for i in range(150)]
    rows += [(201, 2, *position, MONDAY) for position in _INVALID_POSITIONS]
    rows += [
        (202, 2, *_random_point_near(rng, _TOWN_CENTRES[0], 5), None) for _ in range(10)
    ]
    boundary_positions = [
        (CITY_CENTRE.x + 1200, CITY_CENTRE.y + 1600),
        QUADRANT_SPLIT,
        CITY_BOX.centre,
        (CITY_BOX.max_x, CITY_BOX.max_y),
        (-1e-20, -0.0),
        (100.0, 0.0),
        (9e7, -9e7),
    ]
    rows += [
        (210 + i, 2**62 + i, *position, MONDAY)
        for i, position in enumerate(boundary_positions)
    ]
    rows += rng.choices(rows, k=60)
    return rng.sample(rows, len(rows))


def _pois(rng: random.Random) -> list[tuple]:
    positions = [
        _random_point_near(rng, rng.choice(_TOWN_CENTRES), 12) for _ in range(110)
    ]
    positions += [_TOWN_CENTRES[0]] * 8 + _INVALID_POSITIONS
    rows = [
        (2**40 - i, rng.choice(_TAGS), *position)
        for i, position in enumerate(positions)
    ]
    return rows + rows[-10:]


def _to_csv_line(row: tuple) -> str:
    fields = ("" if value is None else str(value) for value in row)
    return ",".join(
        '"{}"'.format(field.replace('"', '""')) if '"' in field else field
        for field in fields
    )


def _generate_fix_lines(rng: random.Random, fixes: list[tuple]) -> list[tuple]:
    corrections = [
        (id_, oid, *_random_point_near(rng, _TOWN_CENTRES[1], 3), ts)
        for id_, oid, _, _, ts in fixes[:30]
    ]
    lines = [
        _to_csv_line(row) for row in fixes + corrections + fixes[:40]
    ] + _MALFORMED_LINES
    lines += [
        '"5", 6 ,-3.224E5,"4463400", 2008-02-04 08:00:00 ',
        "5,6,1,2,2008-02-30 08:00:00",
    ]
    rng.shuffle(lines)
    return [(i, 1 + i * 4 // len(lines), line) for i, line in enumerate(lines)]


def _generate_poi_lines(pois: list[tuple]) -> list[tuple]:
    lines = (
        [_to_csv_line(row) for row in pois]
        + _MALFORMED_LINES
        + ['+9,"", -322400 ,4463400.']
    )
    return list(enumerate(lines))


def _generate_search_boxes(rng: random.Random) -> list[tuple]:
    time_bounds = [None, None, MONDAY, at(1800), datetime(2009, 7, 1)]
    boxes = [
        (-1e300, -1e300, 1e300, 1e300, None, None),
        (*_TOWN_CENTRES[0], *_TOWN_CENTRES[0], None, None),
    ] * 2
    boxes += [
        (*corner, 5.0, 5.0, None, None)
        for corner in [*_INVALID_POSITIONS, (-math.inf, 0.0)]
    ]
    for _ in range(40):
        x, y = _random_point_near(rng, rng.choice(_TOWN_CENTRES), 15)
        half_side = rng.choice([-100, 100, 400, 9000])
        boxes.append(
            (
                x - half_side,
                y - half_side,
                x + half_side,
                y + half_side,
                *rng.choices(time_bounds, k=2),
            )
        )
    return [(i, *box) for i, box in enumerate(boxes)]


def _generate_geofences() -> list[tuple]:
    radii = [0.0, 100.0, 100.0, 260.0, 12000.0, -100.0, None, math.nan, math.inf]
    circles = [
        (*centre, radius)
        for centre in (_TOWN_CENTRES[0], _TOWN_CENTRES[3])
        for radius in radii
    ]
    circles += [(*position, 100.0) for position in _INVALID_POSITIONS]
    return [(i, None, *circle) for i, circle in enumerate(circles)]


def _generate_districts() -> list[tuple]:
    concave = [(-200, -200), (200, -200), (200, 200), (0, 0), (-200, 200)]
    self_intersecting = [
        (-300, -300),
        (300, 300),
        (300, -300),
        (-300, 300),
        (-300, -300),
    ]
    shapes = [
        concave,
        concave[::-1],
        self_intersecting,
        [(0, 0), (100, 0), (400, 0)],
        concave[:2],
        [],
    ]
    rings = [
        [(x + dx, y + dy) for dx, dy in shape]
        for x, y in _TOWN_CENTRES[::3]
        for shape in shapes
    ]
    rings += [
        None,
        [*concave, None],
        *([*concave, position] for position in _INVALID_POSITIONS),
    ]
    return [(i, None, ring) for i, ring in enumerate(rings)]
