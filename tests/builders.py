"""Builders for test input rows. All data is synthetic, including the corrupted values."""

from __future__ import annotations

import random
from datetime import datetime

from ranlens.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    epoch_ms,
    format_hour_labels,
)
from ranlens.radio.measurements import FIELD_COUNT, FIELD_INDEXES, REPORT_TIME_FIELD
from ranlens.signalling.events import VALUE_COLUMNS
from ranlens.sources.dataset import EVENT_TABLES

NINE_AM_MS = epoch_ms(datetime(2018, 11, 5, 9))

_MEASUREMENT_DEFAULTS = {
    "ecgi": "1-1",
    "reportid": "1",
    "LteScRSRP": -90,
    "LteNcRSRP": -100,
    "LteScRSRQ": -8,
    "LteNcRSRQ": -12,
    "LteScEarfcn": 38400,
    "LteScPci": 1,
    "LteNcEarfcn": 38400,
    "LteNcPci": 2,
    "UELongitude": 1.5,
    "UELatitude": 1.5,
}

_EDGE_CASE_NUMBERS = (
    *(
        "NIL",
        "nil",
        " NIL",
        "",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "-9,5",
        "-90dBm",
        "−90",
    ),
    *("-90d", "-90F", "0x1p3", "٩٠", "-", ".", "1e", " -90"),
    *(" -90 ", "\t-91\x01", "-9.25e1", "-.5", "-93.", "+4", "-0", "-95.15"),
)
_EDGE_CASE_CODES = (
    "NIL",
    "",
    "007",
    "7",
    " 7",
    "7 ",
    "0000000007",
    "99999999999",
    "٧",
    "-1",
    "038400",
)
_EDGE_CASE_NAMES = (
    "",
    " ",
    "NIL",
    'a,"b"\n',
    "x\r\ny",
    "\\N",
    "备用",
    "～",
    "\U0001f4e1",
    "a=b",
)


def make_measurement(
    folder: str = "2018110500", enb_id: int = 1, time: str = "NIL", **values
) -> dict:
    """Build a measurement line row, using defaults for unspecified fields."""
    fields = ["NIL"] * FIELD_COUNT
    fields[REPORT_TIME_FIELD] = time
    for name, value in {**_MEASUREMENT_DEFAULTS, **values}.items():
        fields[FIELD_INDEXES[name]] = str(value)
    return {"enb_id": enb_id, "folder": folder, "line": "|".join(fields)}


def event(
    time_ms: int = NINE_AM_MS, serial: object = 0, salt: int = 1, **values
) -> dict:
    """Build an event row: by default a success with correct time labels and no write delay."""
    date_id, hour_id = format_hour_labels(time_ms)
    return {
        "row_key": f"hbase{salt:02d}-{time_ms:013d}-{serial}",
        "date_id": date_id,
        "hour_id": hour_id,
        "tai": "001-01-10",
        "mme_info": "MME1",
        "result": "SUCCESS",
        "l_service_req_trigger": "UE",
        "written_ms": time_ms,
        **values,
    }


def make_site(
    site_id: int, ecgi: str | None, lon: object, lat: object, **values
) -> dict:
    defaults = {"pci": 2, "earfcn": 38400, "tac": "10"}
    return {
        "id": site_id,
        "ecgi": ecgi,
        "longitude": str(lon),
        "latitude": str(lat),
        **defaults,
        **values,
    }


def grid(
    width: int, height: int, step: float = 1, west: float = 0, south: float = 0
) -> list[dict]:
    """Build a complete, correctly numbered grid definition."""
    return [
        {
            "id": str(width * y + x + 1),
            "longitude_min": f"{west + x * step:.6f}",
            "longitude_max": f"{west + (x + 1) * step:.6f}",
            "latitude_min": f"{south + y * step:.6f}",
            "latitude_max": f"{south + (y + 1) * step:.6f}",
        }
        for y in range(height)
        for x in range(width)
    ]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small network dataset with many ties, duplicates, hot keys and invalid values."""
    rng = random.Random(seed)
    cells = _cells(rng)
    events = {table: _generate_events(rng) for table in EVENT_TABLES}
    return {
        "grid_info": _generate_grid(rng),
        "site_lte": _sites(rng, cells),
        "mro_lines": _lines(rng, cells),
        "event_puts": _generate_puts(rng, events),
        "cell_antennas": _generate_antennas(rng, cells),
        "event_cells": _generate_trace(rng, events, cells),
        **events,
    }


# The grid spans the equator and a longitude where lexicographic and numeric order differ.
_WIDTH = 48
_HEIGHT = 14
_STEP = 0.001
_WEST = 9.98
_SOUTH = -0.005


def _grid_to_lon_lat(x: float, y: float) -> tuple[str, str]:
    return f"{_WEST + x * _STEP:.5f}", f"{_SOUTH + y * _STEP:.5f}"


def _maybe_inject_edge_case(
    rng: random.Random, probability: float, default, edge_cases
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_grid(rng: random.Random) -> list[dict]:
    rows = [
        row
        for row in grid(_WIDTH, _HEIGHT, _STEP, _WEST, _SOUTH)
        if rng.random() > 0.05
    ]
    for row in rng.sample(rows, 30):
        row[rng.choice(list(row)[1:])] = rng.choice([None, "", "NaN", "1,5", "1d"])
    rows[3]["longitude_max"] = rows[3]["longitude_min"]
    rows[4].update(latitude_min="0.004", latitude_max="0.003")
    rows[5].update(longitude_min=" 9.9905", longitude_max="9.9935 ")
    rows[6].update(latitude_min="-0.0", latitude_max="1e-3")
    rows[7].update(latitude_min="0.5", latitude_max="1e300")
    rows[200]["id"] = "0" + rows[200]["id"]
    return [row for row in rows if row["longitude_min"] != "10.010000"]


def _cells(rng: random.Random) -> list[dict]:
    ecgis = [f"{station}-{sector}" for station in range(30) for sector in range(3)]
    return [
        {
            "ecgi": ecgi,
            "x": rng.randrange(_WIDTH),
            "y": rng.randrange(_HEIGHT),
            "earfcn": _maybe_inject_edge_case(rng, 0.2, 38400, [37900]),
            "pci": _maybe_inject_edge_case(rng, 0.45, 7, [1, 2, 4, 10, 503]),
        }
        for ecgi in [*ecgis, "NIL", "", "～", "\U0001f4e1"]
    ]


def _sites(rng: random.Random, cells: list[dict]) -> list[dict]:
    rows = []
    for index, cell in enumerate(cells[:80] + cells[90:] + rng.sample(cells, 15)):
        position = _grid_to_lon_lat(
            cell["x"] + rng.choice([0, 0.5]), cell["y"] + rng.choice([0, 0.5])
        )
        row = make_site(index * 4001 - 3, f"001-01-{cell['ecgi']}", *position)
        row.update(
            ecgi=_maybe_inject_edge_case(
                rng, 0.2, row["ecgi"], [None, cell["ecgi"], row["ecgi"] + " "]
            ),
            pci=_maybe_inject_edge_case(rng, 0.1, cell["pci"], [None, -1, 504, 9]),
            earfcn=_maybe_inject_edge_case(rng, 0.04, cell["earfcn"], [None]),
            tac=_maybe_inject_edge_case(
                rng, 0.1, str(cell["x"] // 10), [None, "", "radio only"]
            ),
            longitude=_maybe_inject_edge_case(
                rng, 0.08, row["longitude"], [None, "0", *_EDGE_CASE_NUMBERS]
            ),
        )
        rows.append(row)
    return rows


def _lines(rng: random.Random, cells: list[dict]) -> list[dict]:
    rows = []
    for _ in range(2600):
        cell = _maybe_inject_edge_case(rng, 0.67, cells[0], cells)
        x, y = (cell[axis] + round(rng.gauss(0, 7)) / 2 for axis in "xy")
        longitude, latitude = _grid_to_lon_lat(
            _maybe_inject_edge_case(rng, 0.1, x, range(_WIDTH)), y
        )
        folder = f"201811{rng.randint(2, 6):02d}{rng.randrange(2):02d}"
        folder = _maybe_inject_edge_case(
            rng, 0.03, folder, [f"{folder}_retry", "", "misc 1:2"]
        )
        report = {
            "ecgi": cell["ecgi"],
            "reportid": _maybe_inject_edge_case(
                rng, 0.05, rng.randrange(300), ["NIL", "", "01"]
            ),
            "LteScRSRP": _maybe_inject_edge_case(
                rng, 0.03, rng.randint(-118, -100), [-150, -45, -20]
            ),
            "LteScEarfcn": cell["earfcn"],
            "LteScPci": cell["pci"],
            "UELongitude": _maybe_inject_edge_case(
                rng, 0.1, longitude, ["NIL", "0", "-0.0"]
            ),
            "UELatitude": _maybe_inject_edge_case(rng, 0.05, latitude, ["0", "-0.0"]),
        }
        if rng.random() < 0.1:
            rows.append(
                make_measurement(
                    folder, **report, LteNcRSRP="NIL", LteNcEarfcn="NIL", LteNcPci="NIL"
                )
            )
        for neighbour in rng.sample(cells, rng.randrange(6)):
            values = {
                **report,
                "LteNcRSRP": rng.randint(-116, -102),
                "LteScRSRQ": rng.randint(-195, -30) / 10,
                "LteNcRSRQ": rng.randint(-39, -6) / 2,
                "LteNcEarfcn": neighbour["earfcn"],
                "LteNcPci": _maybe_inject_edge_case(rng, 0.05, neighbour["pci"], [300]),
            }
            for name in list(values)[2:]:
                edge_cases = (
                    _EDGE_CASE_CODES
                    if name.endswith(("Earfcn", "Pci"))
                    else _EDGE_CASE_NUMBERS
                )
                values[name] = _maybe_inject_edge_case(
                    rng, 0.025, values[name], edge_cases
                )
            rows.append(make_measurement(folder, rng.randrange(3), **values))
    for row in rng.sample(rows, 300):
        line = row["line"]
        corrupted_lines = [
            line[: rng.randrange(len(line))],
            "",
            line + "|more" * 50,
            f'"{line}',
        ]
        folder = rng.choice(rows)["folder"]
        rows.append(
            {
                **row,
                "folder": folder,
                "line": _maybe_inject_edge_case(rng, 0.3, line, corrupted_lines),
            }
        )
    for folder in ("2018110200", "2018110400", "2018113100", "201811"):
        rows += [
            make_measurement(folder, ecgi="falls-silent", reportid=report_id)
            for report_id in range(60)
        ]
    for time in (
        "2018-11-06 23:59:59",
        "2018-11-03",
        "2018-02-30 00:00",
        "2099-01-01",
        "18-1-1",
    ):
        rows.append(make_measurement("2018110600", ecgi="dated", time=time))
    return rows


def _generate_events(rng: random.Random) -> list[dict]:
    rows_by_key = {}
    for serial in range(3000):
        hour = _maybe_inject_edge_case(rng, 0.5, rng.randrange(-11, 3), range(-81, 39))
        time_ms = (
            NINE_AM_MS
            + hour * HOUR_MS
            + rng.choice([0, 1, 2, 3, 15, 30, 59]) * MINUTE_MS
        )
        time_ms += rng.choice([0, 0, 1, -1])
        tracking_area = _maybe_inject_edge_case(rng, 0.67, 0, range(14))
        mme = "MME1" if hour % 9 < 2 else rng.choice(["MME1", "MME2"])
        outcomes = ["REJECT", "ABORT", "IGNORE", None, "success", "SUCCESS "]
        delays_ms = [n * MINUTE_MS + d for n in (-10, 10, 65, 1800) for d in (-1, 0, 1)]
        for salt in _maybe_inject_edge_case(
            rng, 0.06, [1 + serial % 24], [[1, 9], [24, 2, 3], [0], [25]]
        ):
            row = event(
                time_ms,
                serial,
                salt,
                tai=_maybe_inject_edge_case(
                    rng,
                    0.05,
                    f"001-01-{tracking_area}",
                    [None, "1-", "3", *_EDGE_CASE_NAMES],
                ),
                mme_info=_maybe_inject_edge_case(
                    rng, 0.05, mme, [None, *_EDGE_CASE_NAMES]
                ),
                result=_maybe_inject_edge_case(
                    rng, 0.85 if hour % 12 < 3 else 0.15, "SUCCESS", outcomes
                ),
                l_service_req_trigger=rng.choice(["UE", "PAGING", None, "ue", ""]),
                written_ms=time_ms + _maybe_inject_edge_case(rng, 0.2, 0, delays_ms),
            )
            row.update(
                hour_id=_maybe_inject_edge_case(
                    rng, 0.05, row["hour_id"], [None, "09", "9"]
                ),
                date_id=_maybe_inject_edge_case(
                    rng, 0.03, row["date_id"], [None, "20181105"]
                ),
                row_key=_maybe_inject_edge_case(
                    rng, 0.02, row["row_key"], _make_malformed_keys(row["row_key"])
                ),
            )
            rows_by_key[row["row_key"]] = row
    return [rows_by_key[key] for key in sorted(rows_by_key)]


def _make_malformed_keys(key: str) -> list[str]:
    invalid_timestamp_key = f"{key[:15]}x{key[16:]}"
    return [
        key.upper(),
        f" {key}",
        key[:20],
        key[:21],
        f"{key[:21]}9é",
        invalid_timestamp_key,
        "",
    ]


def _generate_puts(rng: random.Random, events: dict[str, list[dict]]) -> list[dict]:
    values = [
        None,
        b"",
        b"SUCCESS",
        b"MME1",
        b"\x7f",
        b"\xff",
        b"a\xe5\xa4",
        "备用".encode(),
    ]
    values += [
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xf4\x90\x80\x80",
        b"\xe0\x80a",
        b"\xf0\x9f\x98a",
    ]
    rows = []
    for serial in range(500):
        table = rng.choice(EVENT_TABLES)
        target_row = _maybe_inject_edge_case(
            rng, 0.4, rng.choice(events[table]), [event(serial=f"new{serial}")]
        )
        for _ in range(rng.randint(1, 12)):
            put = {
                "row_key": target_row["row_key"],
                "event_name": _maybe_inject_edge_case(
                    rng, 0.03, table.upper(), [table, "L_DETACH"]
                ),
                "qualifier": rng.choice([*VALUE_COLUMNS, "result", "RESULT", "imsi"]),
                "version_ms": target_row["written_ms"]
                + rng.choice([-1, 0, 0, 1, DAY_MS]),
                "value_bytes": rng.choice(values),
            }
            rows.append(put)
    return rows


def _generate_antennas(rng: random.Random, cells: list[dict]) -> list[dict]:
    return [
        {
            "antenna_id": index * 3,
            "ecgi": _maybe_inject_edge_case(
                rng, 0.2, f"001-01-{cell['ecgi']}", [None, cell["ecgi"], "7"]
            ),
            "azimuth": _maybe_inject_edge_case(
                rng, 0.2, rng.randrange(360), [None, 0, -30, 360, 725]
            ),
        }
        for index, cell in enumerate(cells[:85] + rng.sample(cells, 20))
    ]


def _generate_trace(
    rng: random.Random, events: dict[str, list[dict]], cells: list[dict]
) -> list[dict]:
    trace_rows = [
        {
            "event_name": _maybe_inject_edge_case(rng, 0.02, table.upper(), [table]),
            "row_key": _maybe_inject_edge_case(rng, 0.02, row["row_key"], ["unknown"]),
            "ecgi": _maybe_inject_edge_case(
                rng, 0.4, rng.choice(cells)["ecgi"], ["0-0", "0-0 ", None]
            ),
        }
        for table, rows in events.items()
        for row in rng.choices(rows, k=len(rows))
    ]
    return [{"trace_id": trace_id, **row} for trace_id, row in enumerate(trace_rows)]
