"""Random rows, made up for the tests, drawn from so few values that ties, nulls and repeated keys abound."""

import random
from itertools import count

from tests.support.odd_rows import NBSP, PORT_HEADER
from tests.support.tables import at, day

FIRST_ID = 20_000_000

NETWORKS = [f"AS7{number}" for number in range(12)] + ["as70", "AS70 "]
DAYS = [day(number) for number in (1, 2, 3, 5, 11, 12, 19, 28, 31)]
KEYS = ["a", "A", *"bcdefgh"]
NAMES = [
    None,
    "",
    " ",
    "None",
    "Alpha",
    "alpha",
    f"Alpha{NBSP}",
    "Alpha-X",
    "Alp",
    "\N{GREEK CAPITAL LETTER OMEGA}",
]
COUNTS = [None, "", "0", "3", " 3", "03", "4", "5\n", "many"]
IPV4 = [None, "", "192.0.2.1", " 192.0.2.1", "192.0.2.2", "x"]
IPV6 = [None, "", "2001:db8::1", "2001:DB8::1\t"]
SPEEDS = [None, "", "1G", " 1G", "1000M", "2G", "0M", "fast"]
URLS = [None, "", *(f"/ix/{number}" for number in range(4))]
PREFIXES = [
    None,
    "",
    "x",
    "198.18.0.0/24",
    "3ffe::/32",
    "3FFE:0::/33",
    "3ffe:0:8000::/33",
]
PREFIXES += [
    f"198.18.0.{start}/{length}" for start in (0, 64, 128, 192) for length in (25, 26)
]
MESSAGES = [
    "Loading peer_v4",
    "Loading x",
    "Loaded x",
    "Row 1 inserted",
    "Row 2 duplicate",
    "Run finished",
    "a - b",
]


def generate_tied_rows(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_rows(n_rows: int, *columns) -> list[tuple]:
        rows = [tuple(map(rng.choice, columns)) for _ in range(n_rows)]
        return rows + rng.choices(rows, k=n_rows // 5)

    def with_ids(rows: list[tuple]) -> list[tuple]:
        return [(row_id, *row) for row_id, row in zip(count(FIRST_ID), rows)]

    times = [
        f"0{number}/12/2025 {time}"
        for number in (1, 2)
        for time in ("12:00:00 AM", "12:00:00 PM", "01:00:00 PM")
    ]
    entries = [
        f"{time}- root - {level} - {text}"
        for time, level, text in sample_rows(60, times, ["INFO", "ERROR"], MESSAGES)
    ]
    lines = sample_rows(
        300, NETWORKS[:2], ["registry", "routing"], [*entries, None, "", "detail"]
    )
    logs = [
        (FIRST_ID + index % 60, 3 * index, *line) for index, line in enumerate(lines)
    ]
    records = [
        ",".join(map(str, cells))
        for cells in sample_rows(20, NAMES, IPV4, IPV6, SPEEDS, URLS, DAYS[:2])
    ]
    csv_texts = [
        None,
        *(PORT_HEADER + "\n".join(rng.choices(records, k=4)) for _ in range(5)),
    ]
    file_names = [f"AS70_public_peering_0{number}_Dec_2025.csv" for number in (1, 2)]
    return {
        "prefix_counts": sample_rows(
            150,
            NETWORKS,
            ["registry", "routing"],
            DAYS,
            COUNTS,
            COUNTS,
            [None, "2025-12-02"],
            KEYS,
        ),
        "public_peering": with_ids(
            sample_rows(400, NETWORKS, DAYS, NAMES, IPV4, IPV6, SPEEDS, URLS, KEYS)
        ),
        "private_peering": with_ids(
            sample_rows(300, NETWORKS, DAYS, NAMES, NAMES, NAMES, URLS, KEYS)
        ),
        "prefixes": sample_rows(500, NETWORKS, [4, 4, 6], DAYS, PREFIXES, NAMES, KEYS),
        "peers": sample_rows(
            500,
            NETWORKS[:6],
            [4, 6],
            DAYS,
            NAMES,
            [None, "", "X"],
            [None, "", *NETWORKS[:8]],
            KEYS,
        ),
        "exchange_presence": sample_rows(
            200, NETWORKS, DAYS, NAMES, NAMES, NAMES, IPV4, IPV6, KEYS
        ),
        "snapshot_files": with_ids(
            sample_rows(20, NETWORKS[:2], file_names, [at(1), at(2)], csv_texts)
        ),
        "run_logs": logs + logs[::7],
    }
