"""Synthetic edge-case tables that satisfy only the minimum guarantees of the data contract.

Any field may be null or change between versions, timestamps tie and fall on window boundaries, a
third of the rows are skewed to one device, and strings contain characters that break CSV, JSON and
file names. The JSON bodies are deliberately corrupted.
"""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from tests.building import at, technique, write_tables

TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines\r\nthree",
    "Ünï 要 🔒",
    "～",
    'a, "score": 7,\n "value": "b",',
    "\\u002c\\n\x01",
    "#plain",
]
ORGS = ["BIG", "BIG", "BIG", "007", "a/b=c%20", "Ü, 'x'"]
TYPES = ["CB_ANALYTICS"] * 6 + ["WATCHLIST"] * 3 + ["watchlist", None]
TACTICS = ["recon", "launch", "hide, seek", "Hide", "ëxfil"]
TAGS = [
    None,
    "",
    "t2004 T2005",
    *"t2001 T2002.001 x.t2003 port8443 T200 T２００１ a|b".split(),
]
BOUNDARY_TIMES = [datetime(2024, 2, day, tzinfo=UTC) for day in (12, 15, 19, 26)]
EDGE_CASE_TOKENS = [
    None,
    "",
    "READ_SOCKET",
    "MITRE_T2001",
    "MITRE__X",
    "mitre_t2001_x",
    "X_MITRE_T2002_Y",
    "MITRE_T2001_001_X",
    "MITRE_T2001.001_X",
    "MITRE_T2001.0011_X",
    "MITRE_MITRE_T2001_002_X",
    "MITRE_T2003_MITRE_T2004_X",
    "MITRE_ T2001_X",
    "MITRE_T20\n01_X",
    'MITRE_T,"9_X',
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    alerts = [
        _random_alert(rng, alert_id, version)
        for alert_id in [f"a{n}" for n in range(700)] + ["～", "🔒", "a, b", "A1"]
        for version in rng.sample(range(-3, 3), rng.choice([1, 1, 2, 3]))
    ]
    alerts += rng.choices(alerts, k=100) + [alerts[0]] * 300
    rng.shuffle(alerts)
    return write_tables(
        folder,
        alerts=alerts,
        techniques=_random_catalog(rng),
        reports=[
            _random_report(rng, f"r{n}") | {"fetched_at": _random_day(rng)}
            for n in range(20)
        ],
        alert_exports=[_random_export(rng, export_id) for export_id in range(60)],
        catalog_files=[_random_download(rng, release_id) for release_id in range(5)],
        report_responses=[
            _random_response(rng, response_id) for response_id in range(200)
        ],
        search_requests=[_random_request(rng, request_id) for request_id in range(80)],
    )


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.06 else value


def _random_day(rng: Random) -> datetime:
    return BOUNDARY_TIMES[-1] - timedelta(days=rng.randrange(-2, 32))


def _random_timestamp(rng: Random) -> datetime | None:
    boundary_time = rng.choice(BOUNDARY_TIMES) + timedelta(
        microseconds=rng.choice([-1, 0, 1])
    )
    aligned_time = at(minutes=10 * rng.randrange(150))
    return _maybe_null(
        rng, rng.choice([boundary_time, aligned_time, aligned_time, _random_day(rng)])
    )


def _random_indicator(rng: Random) -> dict | None:
    tokens = [
        (
            f"MITRE_T{2000 + int(24 * rng.random() ** 2)}_X"
            if rng.random() < 0.7
            else rng.choice(EDGE_CASE_TOKENS)
        )
        for _ in range(rng.randrange(5))
    ]
    sha256 = rng.choice([None, "", "common", "COMMON", f"Ab{rng.randrange(1500)}"])
    return _maybe_null(rng, {"sha256": sha256, "ttps": _maybe_null(rng, tokens)})


def _random_alert(rng: Random, alert_id: str, version: int) -> dict:
    account = f"{rng.choice('dDéÉ')}\\user{rng.randrange(120)}"
    state = rng.choice(["OPEN", "DISMISSED", "CONFIRMED", "dismissed", "", None])
    return {
        "id": alert_id,
        "legacy_alert_id": rng.choice(TEXTS),
        "org_key": rng.choice(ORGS),
        "type": rng.choice(TYPES),
        "severity": _maybe_null(rng, rng.choice([*range(-1, 10)] * 8 + [10, 99])),
        "create_time": _random_timestamp(rng),
        "first_event_time": _random_timestamp(rng),
        "last_update_time": BOUNDARY_TIMES[1] + timedelta(days=version),
        "process_name": rng.choice([None, "sh", "SH", "sh "]),
        "reason": rng.choice(TEXTS),
        "device_id": _maybe_null(rng, rng.choice([-7, *rng.sample(range(90), 2)])),
        "device_name": rng.choice(TEXTS),
        "device_os": rng.choice(["WINDOWS", "LINUX", "MAC", "mac", None]),
        "device_username": rng.choice([None, "", "svc", account, account]),
        "sensor_action": rng.choice([None, "", "DENY", "deny", "TERMINATE", "ALLOW"]),
        "threat_indicators": _maybe_null(
            rng, [_random_indicator(rng) for _ in range(rng.randrange(4))]
        ),
        "report_id": _maybe_null(rng, rng.choice(["r0", f"r{rng.randrange(30)}"])),
        "report_title": rng.choice(TEXTS),
        "workflow": _maybe_null(rng, {"state": state, "changed_by": rng.choice(TEXTS)}),
    }


def _random_catalog(rng: Random) -> list[dict]:
    entries = [
        technique(
            f"T{2000 + offset}",
            *rng.choices([*TACTICS, None], k=rng.randrange(4)),
            technique=rng.choice(
                ["Account Manipulation", "account manipulation", *TEXTS]
            ),
            matrix=rng.choice(TEXTS),
            platform=_maybe_null(
                rng, rng.sample(["windows", "linux", "macOS", "other", None], 2)
            ),
        )
        for offset in [*range(15), 1, 2]
    ]
    replaced_by = {15: 16, 16: 1, 17: 18, 18: 17, 19: 99, 20: 21, 3: 15}
    return [
        *entries,
        entries[0],
        *(
            technique(f"T{2000 + old}", revoked=True, revoked_by=f"T{2000 + new}")
            for old, new in replaced_by.items()
        ),
        technique("T2021", "recon", x_mitre_is_subtechnique=None),
        technique("T2022", tactic=None, revoked=False),
        technique("T2001.001", "recon", x_mitre_is_subtechnique=True),
        technique('T,"9', "launch", ""),
        technique("", "recon"),
        technique(None, "lonely"),
    ]


def _random_report(rng: Random, report_id: str) -> dict:
    return {
        "id": report_id,
        "title": rng.choice(TEXTS),
        "description": rng.choice(TEXTS),
        "severity": _maybe_null(rng, rng.randrange(11)),
        "tags": _maybe_null(rng, rng.choices(TAGS, k=rng.randrange(5))),
        "owner": _maybe_null(
            rng, {"team": rng.choice(TEXTS), "feed": rng.choice(TEXTS)}
        ),
    }


def _corrupt_record(rng: Random, record: dict):
    """Return the record with missing, mistyped or extra fields, or occasionally an invalid value."""
    invalid_values = [
        7,
        2**40,
        7.5,
        7.0,
        True,
        "seven",
        "true",
        [1, "x"],
        {"a": 1},
        None,
    ]
    if rng.random() < 0.03:
        return rng.choice(invalid_values)
    corrupted = {
        rng.choice(["note", "Severity", "dotted.key", "back`tick"]): rng.choice(
            invalid_values
        )
    }
    for key, value in record.items():
        if rng.random() > 0.03:
            corrupted[key] = (
                rng.choice(invalid_values) if rng.random() < 0.05 else value
            )
    return corrupted


def _random_body(rng: Random, document) -> str | None:
    text = json.dumps(
        document,
        indent=rng.choice([None, 2]),
        ensure_ascii=rng.random() < 0.5,
        default=datetime.isoformat,
    )
    malformed = [
        None,
        "",
        " \r\n\t",
        "\x0b",
        text[:-9],
        text + "]",
        text + ",1",
        text * 2,
    ]
    unexpected = [
        "null",
        "[]",
        '"text"',
        '{"message": "busy"}',
        '{"results": {}}',
        "<html>",
    ]
    return rng.choice(malformed + unexpected) if rng.random() < 0.3 else f" {text}\n"


def _random_export(rng: Random, export_id: int) -> dict:
    results = [
        _corrupt_record(
            rng, _random_alert(rng, f"a{rng.randrange(650, 750)}", rng.randrange(-2, 4))
        )
        for _ in range(rng.choice([0, 3, 20]))
    ]
    num_found = rng.choice([len(results), len(results) + 5, -1, "99", 99.5, None])
    return {
        "export_id": export_id,
        "project": "p",
        "alert_type": rng.choice(["CB_ANALYTICS", "WATCHLIST"]),
        "exported_at": _random_day(rng),
        "body": _random_body(rng, {"results": results, "num_found": num_found}),
    }


def _random_download(rng: Random, release_id: int) -> dict:
    text = json.dumps([_corrupt_record(rng, entry) for entry in _random_catalog(rng)])
    body = [text, None, text, '{"error": "busy"}', text[:-1]][release_id]
    return {"release_id": release_id, "downloaded_at": _random_day(rng), "body": body}


def _random_response(rng: Random, response_id: int) -> dict:
    report_id = rng.choice(["r0", f"r{rng.randrange(5, 28)}"])
    return {
        "response_id": response_id,
        "requested_id": f"r{rng.randrange(27)}",
        "fetched_at": _random_day(rng),
        "http_status": rng.choice([200, 200, 404, None]),
        "body": _random_body(rng, _corrupt_record(rng, _random_report(rng, report_id))),
    }


def _random_request(rng: Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "project": "a/b",
        "org_key": rng.choice([*ORGS, "unknown"]),
        "alert_type": rng.choice(
            ["CB_ANALYTICS", "WATCHLIST", "ALL", "ALL", None, "all"]
        ),
        "lookback_days": rng.choice([None, None, 1, 4, 7, 14, 0, -3, 2**31 - 1]),
        "requested_at": rng.choice(BOUNDARY_TIMES),
    }
