"""Edge-case tables, far dirtier than production data. All values, including malformed text, are synthetic.

Values are sampled from small pools, so ties, duplicates and near matches are common, and nullable columns
are often null. The history is skewed: a third belongs to one hold and one item, half of that at one timestamp.
"""

import datetime as dt
import hashlib
import re
from random import Random

from holdlog.schemas import HOLDS
from tests.builders import epoch_to_datetime, local_epoch

DAY = 86_400
NOW = local_epoch("2025-11-03 12:00")

CODES = [
    *"aa bb cc dd ee ff gg hh ii".split() * 3,
    "AA",
    "aa ",
    " bb",
    "",
    "É",
    "é",
    "\uff5e",
    "📚",
    None,
    None,
]
TEXTS = [
    *(
        "plain",
        "Plain",
        " padded ",
        "",
        "a,b",
        'say "hi"',
        '""',
        "back\\slash",
        "(round)",
        "two\nlines",
        "cr\r\nlf",
    ),
    *(
        "tab\there",
        "vertical\vtab",
        "no\u00a0break",
        "#hash",
        "NULL",
        "Zürich",
        "Zu\u0308rich",
        "long " * 999,
        None,
    ),
]
STATUSES = [*"iiiijbbtt0&", "I", "b ", "", None]
FLAGS = [True, False, False, None]
RECORD_IDS = [*range(1, 60), None]
GROUP_CODES = [*range(12), None]

# Epochs on both sides of year boundaries, DST transitions, week starts and query cutoffs.
BOUNDARY_EPOCHS = [
    local_epoch(wall_clock) + offset
    for wall_clock in (
        *(
            "2024-10-14",
            "2024-10-21",
            "2024-10-28",
            "2024-11-03 01:30",
            "2024-12-30",
            "2025-01-01",
            "2025-01-06",
        ),
        *(
            "2025-03-09 03:00",
            "2025-06-01",
            "2025-09-01",
            "2025-10-13",
            "2025-10-20",
            "2025-10-27",
        ),
    )
    for offset in (-1, 0, 1, 3_600, 14_400, 28_801)
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    choice = rng.choice
    holds = [_generate_hold(rng, hold_id) for hold_id in (*range(-2, 300), 10**12)]
    # The last run is missing from poll_runs, and one run in poll_runs has no rows in hold_polls.
    run_epochs = [NOW + i * DAY // 2 for i in range(1, 24)]
    return {
        "holds": holds,
        "hold_polls": _generate_polls(
            rng, holds[:150], run_epochs[:5] + run_epochs[6:]
        ),
        "poll_runs": [
            (epoch, None if i % 7 == 0 else epoch + 60)
            for i, epoch in enumerate(run_epochs[:-1])
        ],
        "hold_history": _history(rng, holds),
        "record_metadata": [
            (record_id, choice([*"iiiiipbI", None]), choice([record_id, None]))
            for record_id in range(1, 52)
        ],
        "item_record": [
            (record_id, choice(CODES), choice([1, 2, None]), choice(GROUP_CODES))
            for record_id in range(8, 56)
        ],
        "statistic_groups": [
            (choice(GROUP_CODES), choice(CODES), choice(TEXTS)) for _ in range(16)
        ]
        + [(3, None, None)] * 2,
        "locations": [
            (code, choice(TEXTS))
            for code in ("aa", "bb", "cc", "dd", "ee", "ff", "Gg", "gG", "", "é", "📚")
        ],
        "location_lines": [
            (3 * i, _generate_line(rng)) for i in rng.sample(range(40), 40)
        ],
    }


def expected_fingerprint(hold: dict) -> str:
    """Compute a hold's fingerprint with a pure-Python reference implementation."""

    def serialize_field(value: object) -> str:
        if value is None:
            return ""
        if isinstance(value, bool):
            return "t" if value else "f"
        if isinstance(value, dt.datetime):
            value = (
                f"{value:%Y-%m-%d %H:%M:%S}"
                + f".{value:%f}".rstrip("0").rstrip(".")
                + "+00"
            )
        if re.fullmatch(r'[^"\\(),\s]+', str(value), re.ASCII):
            return str(value)
        return '"' + value.replace("\\", "\\\\").replace('"', '""') + '"'

    return hashlib.md5(
        f"({','.join(serialize_field(hold.get(name)) for name in HOLDS.names)})".encode()
    ).hexdigest()


def _generate_hold(rng: Random, hold_id: int) -> dict:
    choice = rng.choice

    def sample_timestamp(typical_epoch: int) -> dt.datetime | None:
        epoch = choice(
            [typical_epoch] * 12
            + [-2, -1, 0, NOW - 1, NOW, NOW + DAY, 2**31 - 1, -(2**31) - 1, None]
        )
        return (
            None
            if epoch is None
            else epoch_to_datetime(epoch + choice([0, 0, 0.25, 0.499, 0.5]))
        )

    return {
        "id": hold_id,
        "patron_record_id": choice(RECORD_IDS),
        "record_id": choice(RECORD_IDS),
        "placed_gmt": sample_timestamp(NOW - rng.randrange(60 * DAY)),
        "expires_gmt": sample_timestamp(NOW + rng.randrange(-4 * DAY, 12 * DAY)),
        "status": choice(STATUSES),
        **{
            name: choice(FLAGS)
            for name in ("is_frozen", "is_ir", "is_ill", "is_ir_converted_request")
        },
        **{
            name: choice(CODES)
            for name in (
                "location_code",
                "pickup_location_code",
                "ir_pickup_location_code",
            )
        },
        **{name: choice(TEXTS) for name in ("note", "ir_print_name")},
        **{
            name: choice([0, -1, None])
            for name in ("delay_days", "patron_records_display_order")
        },
        "records_display_order": choice([0, 1, None]),
    }


def _generate_polls(
    rng: Random, holds: list[dict], run_epochs: list[int]
) -> list[dict]:
    rows = []
    for hold in holds:
        variant = _generate_hold(rng, hold["id"])
        states = [
            None,
            hold,
            *(
                hold | {name: variant[name]}
                for name in ("status", "note", "pickup_location_code")
            ),
        ]
        state = rng.choice(states)
        for run_epoch in run_epochs:
            state = rng.choice(states) if rng.random() < 0.3 else state
            if state is not None:
                received_at = epoch_to_datetime(
                    run_epoch + rng.choice([5, 5, 3_600, 3_600.001, 2 * DAY])
                )
                rows += [
                    state | {"run_epoch": run_epoch, "received_at": received_at}
                ] * rng.choice([1, 1, 1, 2])
    return rng.sample(rows, len(rows))


def _history(rng: Random, holds: list[dict]) -> list[dict]:
    hot_key = {
        "hold_id": 7,
        "record_id": 9,
        "patron_record_id": 3,
        "placed_epoch": BOUNDARY_EPOCHS[30],
    }
    rows = [_generate_version(rng) for _ in range(3_000)]
    rows += [_generate_version(rng) | hot_key for _ in range(750)]
    rows += [
        _generate_version(rng) | hot_key | {"modified_epoch": BOUNDARY_EPOCHS[-1] + DAY}
        for _ in range(750)
    ]
    for hold in holds[::2]:
        placed_epoch = hold["placed_gmt"] and round(hold["placed_gmt"].timestamp())
        overrides = {
            "hash_row": expected_fingerprint(hold),
            "hold_id": hold["id"],
            "placed_epoch": placed_epoch,
        }
        rows.append(_generate_version(rng) | overrides)
    rows += [
        _generate_version(rng) | {"hash_row": invalid_hash}
        for invalid_hash in ("", "A" * 32, "a" * 31, "a" * 32 + "\n")
    ]
    return rng.sample(rows, len(rows))


def _generate_version(rng: Random) -> dict:
    choice = rng.choice
    hold_id = choice([rng.randrange(1_200)] * 20 + [None])
    placed_epoch = choice(
        [BOUNDARY_EPOCHS[(hold_id or 0) % len(BOUNDARY_EPOCHS)]] * 9
        + [choice(BOUNDARY_EPOCHS), -2, None]
    )
    valid_local_id = (
        None if None in (hold_id, placed_epoch) else int(f"{placed_epoch}{hold_id}")
    )
    return {
        "hash_row": f"{rng.getrandbits(128):032x}",
        "hold_id": hold_id,
        "local_hold_id": choice([valid_local_id] * 9 + [1, None]),
        "placed_epoch": placed_epoch,
        "modified_epoch": choice(
            [
                choice(BOUNDARY_EPOCHS),
                rng.randrange(BOUNDARY_EPOCHS[0], BOUNDARY_EPOCHS[-1]),
            ]
            * 9
            + [None]
        ),
        "expires_epoch": choice([NOW, NOW, None]),
        "record_type_code": choice([*"iiiiiibI", None]),
        "status": choice(STATUSES),
        "agency_code_num": choice([1, 2, None]),
        "checkin_statistics_group_code_num": choice(GROUP_CODES),
        "checkin_statistics_group_name": choice([None, None, None, "", "stored"]),
        "note": choice(TEXTS),
        "is_deleted": choice([0] * 9 + [1]),
        "deleted_epoch": choice([None] * 9 + [NOW]),
        **{
            name: choice(RECORD_IDS)
            for name in (
                "patron_record_id",
                "patron_record_num",
                "record_id",
                "record_num",
            )
        },
        **{
            f"{name}_location_code": choice(CODES)
            for name in ("s", "item", "pickup", "ir_pickup")
        },
        **{
            name: choice([0, 0, 1, None])
            for name in ("is_frozen", "is_ir", "is_ill", "is_ir_converted_request")
        },
        **{
            name: choice([0, 0, -1, None])
            for name in ("delay_days", "records_display_order")
        },
    }


def _generate_line(rng: Random) -> str:
    codes = [code for code in CODES if code is not None] + ['"cc"', '""', '"']
    names = [
        "North",
        '"North"',
        '"The ""Annex"""',
        'half"quoted"',
        "",
        '""',
        " ",
        "a,b",
        "Zürich",
    ]
    fields = [rng.choice(codes), rng.choice(names), "7", "extra"]
    return "\t".join(fields[: rng.choice([0, 1, 2, 3, 3, 4])]) + rng.choice(
        ["", "", "\r", "\r\r"]
    )
