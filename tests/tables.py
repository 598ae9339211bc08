"""A small social network dataset of edge cases. All accounts, events and lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import (
    create_arrow_table,
    generate_edge_case_ids,
    generate_skewed_pairs,
)
from tightknit.sources.tables import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)

# Synthetic, deliberately malformed lines, mapped to their expected rejection reasons.
MALFORMED_LINES = {
    "": "blank",
    " \t\x0b": "blank",
    " 1 2": "indented",
    " # note": "indented",
    "7": "one_token",
    "7 ": "one_token",
    "1,2": "one_token",
    "1 2": "one_token",
    "1.5 2": "not_integer",
    "1 2.0": "not_integer",
    "1_0 2": "not_integer",
    "\x011 2": "not_integer",
    "1 2\u0085": "not_integer",
    "١ 2": "not_integer",
    "+ 2": "not_integer",
    "99999999999999999999 x": "not_integer",
    "9223372036854775808 1": "out_of_range",
    "1 -9223372036854775809": "out_of_range",
}
_EDGE_LINE_FORMATS = (
    "{}\t{}",
    "{} \t {}  ",
    "{:+} {:+} 0.7 é",
    "{:030}\x0b{:025}",
    "{}\x0c{}\r",
)


def write_tables(data_dir, tables):
    """Write every table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    ids = generate_edge_case_ids(40)
    pairs = generate_skewed_pairs(seed)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def sample_timestamp(step, max_steps):
        return START + step * rng.randrange(-max_steps, max_steps)

    def sample_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    lines = [
        rng.choice(_EDGE_LINE_FORMATS).format(*pair)
        for pair in pairs
        if None not in pair
    ]
    lines += ["# header", "#1 2"]
    crawl_lines = rng.sample(lines, 300) + list(MALFORMED_LINES)
    event_types = ("follow", "unfollow") * 6 + ("FOLLOW", "unfollow ", "mute", None)
    event_pairs = rng.sample(pairs, 120) + generate_skewed_pairs(seed + 1, 45, 30)[:60]
    events = [
        (
            rng.randrange(5),
            *rng.choice(event_pairs),
            rng.choice(event_types),
            maybe_null(sample_timestamp(timedelta(seconds=1), 2)),
            sample_timestamp(timedelta(hours=1), 100),
        )
        for _ in range(500)
    ]
    events += [
        (9, src, dst, "unfollow", START, START) for src, dst in ((900, 900), (901, 902))
    ]
    messages = []
    for message_id in range(450):
        sender = maybe_null(sample_skewed(ids[:14]))
        sent_at = sample_timestamp(timedelta(hours=4), 30)
        logged_at = sent_at + timedelta(hours=rng.choice((-1, 0, 0, 0, 48, 49)))
        for recipient in {
            maybe_null(sample_skewed(ids[1:14])) for _ in range(rng.randint(1, 2))
        }:
            messages.append(
                (message_id, sender, recipient, maybe_null(sent_at), logged_at)
            )

    return {
        "follow_edges": [
            (*pair, maybe_null(sample_timestamp(timedelta(hours=372), 6)))
            for pair in pairs
        ],
        "follow_events": add_duplicates(events),
        "edge_lines": [
            (f"part-{i % 2}", i // 2 + 1, line) for i, line in enumerate(lines)
        ],
        "crawl_lines": add_duplicates(
            [
                (f"crawl-{i % 4}", i // 4 + 1, line, START - timedelta(days=i % 4))
                for i, line in enumerate(crawl_lines)
            ]
        ),
        "messages": add_duplicates(messages),
        "accounts": [
            (
                account,
                maybe_null(sample_timestamp(timedelta(hours=2), 3)),
                maybe_null(sample_skewed(("north", "North", "south"))),
                maybe_null(rng.random() < 0.3),
            )
            for account in [*ids[:-3], 5000]
        ],
        "memberships": add_duplicates(
            [
                (sample_skewed(ids[:25]), maybe_null(sample_skewed(ids[3:])), START)
                for _ in range(400)
            ]
        )
        + [(77, None, START)],
        "watchlist": [
            (account, START) for account in (ids[0], ids[1], ids[9], ids[9], 900, 5000)
        ],
        "lineitem": add_duplicates(
            [
                (sample_skewed(range(40)), maybe_null(rng.choice(ids)))
                for _ in range(120)
            ]
        ),
    }
