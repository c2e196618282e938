"""Synthetic test data. All games, names and URLs are fictitious, and any corruption is intentional."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql.pandas.types import to_arrow_schema

from chesslake.schemas import GAME_TAGS
from chesslake.sources.datasets import DATASETS

EPOCH = datetime(2024, 4, 1, tzinfo=UTC)

_EDGE_CASE_NUMBERS = [
    None,
    "",
    "?",
    "1500?",
    "15.5",
    " +7\t",
    "-0",
    "1e3",
    "\x017",
    "١٢",
    "007",
]
_INT_BOUNDARY_VALUES = ["2147483647", "-2147483648", "2147483648"]
_EDGE_CASE_NAMES = [None, "", "?", "Ünal", "PLAYER1", "player1", "😀", "\uffee", " "]
_EDGE_CASE_VALUES = {
    "utc_date": [
        *(None, "", "????.??.??", "2024.02.30", "2024.02.29", "2023.02.29", "2024.3.1"),
        *(
            "2024-03-01",
            " 2024.03.01",
            "0000.01.01",
            "1582.10.10",
            "a/b=c%20é",
            "..",
            "9" * 300,
        ),
        "__HIVE_DEFAULT_PARTITION__",
    ],
    "event_name": [
        *(
            "",
            "?",
            "Rated Standard game",
            " Rated  Bullet game ",
            "Rated UltraBullet game",
        ),
        *(
            "Rated Correspondence game",
            "gagameme http",
            "Rated endgame cup 1/2: Café=50%",
        ),
        "Rated Blitz swiss https://chess.example/s1\x0bhttps://chess.example/s2",
        "Rated Blitz tournament https://chess.example/t\u00a0\u20281",
        "\tStandard",
    ],
    "time_control": [None, "-", "?", "060+00", "1234567+0", "60+0 ", "40/7200:3600"],
    "opening": [
        None,
        "",
        "?",
        ": only",
        ' Q "x" \\ : y',
        "Mate# in one",
        "medieval",
        "a\u2028b",
    ],
    "eco": [None, "", "?", "F00", "a00", "A001"],
    "site": [None, "", "https://chess.example/1", "https://chess.example/😀"],
    "termination": [None, "", "normal", "Abandoned"],
    "game_result": [None, "*", "?", "1-0 "],
    "moves": [
        *(
            None,
            "",
            "12.. ",
            "no number",
            "1. e4 99999999999. e5 1-0",
            "1. e4 7... e5 { St. x } *",
        ),
        "1. e4{[%eval 0.5]}e5?!{a}{[%eval -12.3][%eval 1]} $1 {[%clk 100:99:99]} [%eval 3] 1-0",
        "1. e4 { [%eval #-3] [%eval 9999.99] } } Nf3!?+ { [%eval 12345] [%eval 0.123] } é {d4",
        "{ [%eval 1] } 1.e4 a?b?? { { [%eval -0.07] [%clk 0:00:09] } x\ty { [%eval 0.29] } 0-1",
    ],
    "white": _EDGE_CASE_NAMES,
    "black": _EDGE_CASE_NAMES,
    "white_title": ["BOT", "GM", "gm", ""],
    "black_title": ["BOT", "IM", "bot"],
    "white_elo": [*_EDGE_CASE_NUMBERS, *_INT_BOUNDARY_VALUES, "299", "3400"],
    "black_elo": [*_EDGE_CASE_NUMBERS, *_INT_BOUNDARY_VALUES],
    "white_rating_diff": [*_EDGE_CASE_NUMBERS, *_INT_BOUNDARY_VALUES, "+20", "-21"],
    "black_rating_diff": [*_EDGE_CASE_NUMBERS, "-20", "+21"],
}


def make_movetext(
    plies: int, result: str = "1-0", rng: random.Random | None = None
) -> str:
    """Build movetext with evaluation and clock annotations, randomized if ``rng`` is given."""
    tokens = []
    for ply in range(plies):
        san = (
            rng.choices(["e4", "Nf3?", "Qh5#", "O-O"], [40, 2, 1, 1])[0]
            if rng
            else "e4"
        )
        score, clock = (rng.gauss(0, 5), rng.randrange(240)) if rng else (0.17, 60)
        move_number = f"{ply // 2 + 1}{'...' if ply % 2 else '.'}"
        comment = f"[%eval {score:.2f}] [%clk 0:{clock // 60:02}:{clock % 60:02}]"
        tokens.append(f"{move_number} {san} {{ {comment} }}")
    return " ".join([*tokens, result])


def game(number: int = 1, **overrides) -> dict:
    """Build a parsed game row whose default values pass every quiz rule."""
    return {
        "game_id": number,
        "file_month": "2024-03",
        "loaded_at": EPOCH,
        "utc_date": "2024.03.05",
        "utc_time": "12:00:00",
        "event_name": "Rated Blitz game",
        "time_control": "180+2",
        "opening": "Test Opening: Main Line",
        "eco": "B20",
        "site": f"https://chess.example/{number}",
        "termination": "Normal",
        "moves": make_movetext(40, overrides.get("game_result") or "1-0"),
        "game_result": "1-0",
        "white": "ann",
        "white_title": None,
        "white_elo": "1500",
        "white_rating_diff": "+5",
        "black": "bob",
        "black_title": None,
        "black_elo": "1520",
        "black_rating_diff": "-5",
    } | overrides


def pgn(row: dict) -> str:
    """Serialize a game row as PGN, with the ``Event`` tag first."""
    tags = {"event_name": "Event"} | GAME_TAGS | {"utc_time": "UTCTime"}
    lines = [
        f'[{tag} "{row[column]}"]'
        for column, tag in tags.items()
        if row[column] is not None
    ]
    return "\n".join([*lines, "", row["moves"] or row["game_result"] or "", "", ""])


def compress(text: str | bytes) -> bytes:
    return zstandard.compress(text.encode() if isinstance(text, str) else text)


def archive(
    number: int, games: list[dict], month: str = "2024-03", **overrides
) -> dict:
    return {
        "archive_id": number,
        "file_month": month,
        "file_name": "games.pgn.zst",
        "fetched_at": EPOCH + timedelta(hours=number),
        "payload": compress("".join(map(pgn, games))),
    } | overrides


def make_gold_game(number: int, month: str = "2023-10", **overrides) -> dict:
    """Build a sampled gold game row. Pass a string ``elo_range`` to use it as a store document."""
    return (
        game(number, file_month=month, event_name="Blitz")
        | {
            "doc_id": f"{month}-{number}",
            "game_id": f"{month}-{number}",
            "numeric_game_id": number,
            "white_elo": 1500,
            "black_elo": 1520,
            "white_rating_diff": 5,
            "black_rating_diff": -5,
            "elo_diff": 20,
            "number_of_moves": 20,
            "elo_range": 1500,
            "result_comment": "Draw",
            "written_at": EPOCH,
            "updated": "31-12-2099 23:59:59",
        }
        | overrides
    )


def _make_edge_case_game(number: int, rng: random.Random) -> dict:
    result = rng.choice(["1-0", "0-1", "1/2-1/2"])
    elo = rng.choice([1250, 1550, 1550])
    row = game(
        number,
        file_month=rng.choices(["2023-12", "2024-02", "2024-03"], [1, 1, 8])[0],
        loaded_at=EPOCH + timedelta(microseconds=rng.randrange(3)),
        utc_date=f"2024.03.{rng.randint(1, 12):02}",
        utc_time=f"0{rng.randrange(3)}:{rng.choice(['00:00', '30:00', '30:01', '61:00'])}",
        eco=f"{rng.choice('ABCDE')}0{rng.randrange(2)}",
        opening=f"Family {rng.randrange(14)}: Line",
        termination=rng.choice(["Normal", "Time forfeit"]),
        moves=make_movetext(rng.randint(38, 46), result, rng),
        game_result=result,
        white=f"player{rng.choice([0, rng.randrange(30)])}",
        black=f"player{rng.randrange(30)}",
        white_elo=str(elo + rng.randrange(102)),
        black_elo=str(elo),
    )
    return row | {
        column: rng.choice(values)
        for column, values in _EDGE_CASE_VALUES.items()
        if rng.random() < 0.05
    }


def _make_edge_case_pgn(rng: random.Random, num_games: int) -> str:
    noise_lines = [
        *(
            '[White "second"]',
            '[EventDate "2024"]',
            '[Tag_1 ""]',
            "[Board 1]",
            '[Site "x"] ',
            "  ",
        ),
        *(
            '[Né "x"]',
            '[Event"x"]',
            "[Event x]",
            '[Event [Event "x"]',
            '\r[Ev\rent "hidden"]',
        ),
        *(
            ' [Event "indented"]',
            "[Event\tx",
            '[Note "UTCTime"]',
            "1.",
            '"',
            "[",
            "\ufeff",
        ),
    ]
    records = [rng.choice(["", "", "e5 1-0\n\n", "\n\n", "\ufeff", '"junk"\n'])]
    for _ in range(num_games):
        lines = pgn(_make_edge_case_game(rng.randrange(5000), rng)).split("\n")
        if rng.random() < 0.1:
            lines[-3] = lines[-3].replace(" { ", "\n{ ", 3)
        if rng.random() < 0.25:
            lines.insert(rng.randrange(len(lines)), rng.choice(noise_lines))
        if rng.random() < 0.1:
            del lines[rng.randrange(len(lines))]
        text = rng.choice(["\n", "\n", "\r\n"]).join(lines)
        records.append(
            text[: rng.randrange(len(text))] if rng.random() < 0.04 else text
        )
    return "".join(records)


def _make_edge_case_chunks(rng: random.Random) -> list[dict]:
    texts = {
        "2024-03": _make_edge_case_pgn(rng, 120),
        "2024-04": _make_edge_case_pgn(rng, 40).rstrip(),
    }
    chunks = [
        {"file_month": "2024-02", "chunk_no": 12345, "pgn_text": "no game at all"}
    ]
    for month, text in texts.items():
        offsets = [0, len(text), *(rng.randrange(len(text)) for _ in range(25))]
        for boundary in {text.find("\n[Event ", offset) for offset in offsets[2:14]} - {
            -1
        }:
            offsets += [boundary + rng.randrange(10) for _ in range(3)]
        offsets.sort()
        chunks += [
            {"file_month": month, "chunk_no": 16_370 + i, "pgn_text": text[start:end]}
            for i, (start, end) in enumerate(zip(offsets, offsets[1:]))
            if rng.random() > 0.05
        ]
    rng.shuffle(chunks)
    return [
        chunk | {"chunk_id": i, "landed_at": EPOCH + timedelta(minutes=i // 2)}
        for i, chunk in enumerate(chunks)
    ]


def _make_edge_case_archives(rng: random.Random) -> list[dict]:
    valid_frame = compress(pgn(game()))
    accented_pgn = pgn(game(white="é")).encode()
    mid_char_offset = accented_pgn.index("é".encode()) + 1
    skippable_frame = b"\x50\x2a\x4d\x18\x02\x00\x00\x00hi"
    payloads = [
        *(
            compress(_make_edge_case_pgn(rng, size))
            for size in (900, 30, 30, 5, 5, 5, 5, 1)
        ),
        compress(accented_pgn[:mid_char_offset])
        + compress(accented_pgn[mid_char_offset:]),
        *(
            skippable_frame + valid_frame,
            compress(""),
            compress("no game\n\nhere"),
            compress("\r\n"),
        ),
        *(
            b"",
            valid_frame[:-1],
            valid_frame + b"x",
            valid_frame + valid_frame[:9],
            b"<html>",
        ),
        compress(accented_pgn + b"\xc3"),
    ]
    archives = [
        archive(
            i - 2,
            [],
            "2024-04" if i % 3 == 0 else "2024-03",
            payload=payload,
            file_name=rng.choice(["same.pgn.zst", "../é 2020-01/_x", "", "n" * 400]),
            fetched_at=EPOCH + timedelta(days=rng.randrange(4)),
        )
        for i, payload in enumerate(payloads)
    ]
    return [*archives, archive(99, [], "2024-06", payload=b"only damage")]


def _make_edge_case_gold_tables(rng: random.Random) -> dict[str, list[dict]]:
    events = ["Blitz", "Bullet", "", "cup 1/2: Café=50%", "blitz", "007"]
    # DST ends in Chicago between the first two runs. The third run is at 02:15 Chicago time,
    # a local time that falls in the DST gap of the test session's time zone on that date.
    runs = [
        ("2023-10", datetime(2023, 11, 5, 6, 40, tzinfo=UTC), 30),
        ("2023-10", datetime(2023, 11, 5, 7, 10, tzinfo=UTC), 18),
        ("2023-09", datetime(2023, 10, 1, 7, 15, tzinfo=UTC), 12),
    ]

    def make_row(number, month, **overrides):
        defaults = {
            "event_name": events[number // 6 % 6],
            "elo_range": rng.choice([0, 1500]),
        }
        defaults |= {
            "site": rng.choice([None, f"https://chess.example/{rng.random()}"])
        }
        return make_gold_game(number, month, **(defaults | overrides))

    gold_games = [
        make_row(n, month, written_at=ts)
        for month, ts, size in runs
        for n in range(1, size)
    ]
    gold_games += [
        *gold_games[::7],
        make_row(50, "2023-09", written_at=runs[2][1], doc_id="2023-08-3"),
    ]
    store_documents = [
        make_row(number, month, elo_range="900")
        for month in ("2023-08", "2023-09", "2024-04", "oddity")
        for number in rng.sample(range(1, 25), 20)
    ]
    store_documents.append(make_row(3, "2023-09", elo_range="", doc_id="2023-09x"))
    month_keys = [
        {"key_id": "k", "file_month": month, "event_name": event}
        | {
            "min_game_id": first_id + rng.choice([0, 0, 1, -1, 9]),
            "max_game_id": first_id + 5,
        }
        for month in ("2023-08", "2023-08", "2023-09", "2024-04", "2024-06")
        for first_id, event in zip(range(1, 40, 6), events)
    ]
    return {
        "gold_games": gold_games,
        "store_documents": store_documents,
        "month_keys": month_keys,
    }


def _make_edge_case_requests() -> list[dict]:
    sites = [game(number)["site"] for number in [*range(0, 1000, 3), *[1] * 50]]
    requests = [
        {"site": site} for site in [*sites, "", f"{sites[1]} ", sites[1].upper(), None]
    ]
    requests += [
        {
            "file_month": month,
            "record_no": record_no,
            "site": sites[2] if record_no == 7 else None,
        }
        for month in ("2024-03", "2024-04", "1999-01", None)
        for record_no in (None, -1, 1 << 40, *range(400))
    ]
    return [request | {"request_id": i} for i, request in enumerate(requests)]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all tables with nulls, duplicates, skewed keys, extreme values and malformed text."""
    rng = random.Random(seed)
    games = [_make_edge_case_game(number, rng) for number in range(1000)]
    games += [
        game(0, **{name: value})
        for name, values in _EDGE_CASE_VALUES.items()
        for value in values
    ]
    games += [*games[::20], *[game(7)] * 300]
    lines = [
        {"file_id": file_id, "line_no": 1 + 977 * i, "line_text": line}
        for file_id in (1, 2)
        for i, line in enumerate(
            _make_edge_case_pgn(rng, 40).replace("\r", "").split("\n")
        )
    ]
    rng.shuffle(lines)
    return {
        "silver_games": games,
        "pgn_lines": lines,
        "pgn_chunks": _make_edge_case_chunks(rng),
        "pgn_archives": _make_edge_case_archives(rng),
        "game_requests": _make_edge_case_requests(),
    } | _make_edge_case_gold_tables(rng)


def write_snapshots(output_dir: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per dataset. Datasets not in ``tables`` are written as empty tables."""
    output_dir.mkdir(exist_ok=True)
    for dataset in DATASETS:
        table = pa.Table.from_pylist(
            tables.get(dataset.name, []), to_arrow_schema(dataset.schema)
        )
        pq.write_table(table, output_dir / f"{dataset.name}.parquet")
    return str(output_dir)
