"""Brute-force reference implementations of the computations that cannot be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import zstandard

from chesslake.schemas import GAME_TAGS

WHITE_SCORE = {"1-0": 1.0, "1/2-1/2": 0.5, "0-1": 0.0}


def decompress_archive(payload: bytes) -> str | None:
    """Return the decompressed text of an archive, or None if it is corrupt."""
    content = b""
    try:
        while True:
            decompressor = zstandard.ZstdDecompressor().decompressobj()
            content += decompressor.decompress(payload)
            if not decompressor.eof:
                return None
            if not (payload := decompressor.unused_data):
                return content.decode()
    except (zstandard.ZstdError, UnicodeDecodeError):
        return None


def split_record_lines(text: str) -> list[list[str]]:
    """Group non-empty lines by PGN record. The first group holds any lines before the first record."""
    records = [[]]
    for line in filter(None, text.replace("\r", "").split("\n")):
        if line.startswith("[Event "):
            records.append([])
        records[-1].append(line)
    return records


def parse_record(lines: list[str]) -> dict:
    tags = {}
    for line in lines:
        if match := re.fullmatch(r'\[(\w+) "(.*)"\]', line, re.ASCII):
            tags.setdefault(*match.groups())
    movetext_start = next(
        (i for i, line in enumerate(lines) if line.startswith("1.")), None
    )
    game = {column: tags.get(tag) for column, tag in GAME_TAGS.items()}
    game["moves"] = movetext_start and " ".join(lines[movetext_start:])
    if "Site" not in tags:
        reason = "no_site"
    elif "Result" not in tags:
        reason = "no_result"
    else:
        reason = None if lines[-1].endswith(tags["Result"]) else "cut_short"
    return game | {
        "utc_time": tags.get("UTCTime"),
        "reason": reason,
        "line_count": len(lines),
    }


def parse_archives(archives: list[dict]) -> list[dict]:
    """Return one row per record, block of stray text and corrupt archive.

    Rejected rows have a non-null ``reason``.
    """
    rows = []
    for archive in archives:
        metadata = {
            name: archive[name] for name in ("archive_id", "file_month", "fetched_at")
        }
        archive_row = metadata | {"record_no": 0, "site": None}
        text = decompress_archive(archive["payload"])
        if text is None:
            rows.append(archive_row | {"reason": "damaged_archive", "line_count": None})
            continue
        preamble, *records = split_record_lines(text)
        if preamble:
            rows.append(
                archive_row | {"reason": "stray_text", "line_count": len(preamble)}
            )
        rows += [
            metadata | {"record_no": i} | parse_record(lines)
            for i, lines in enumerate(records, 1)
        ]
    return rows


def plies(moves: str) -> list[dict]:
    """Tokenize PGN movetext and return one row per ply (half-move)."""
    annotated_moves = []
    for token in re.findall(r"\{[^}]*\}?|[^ {]+", moves):
        if re.match("[A-Za-z]", token):
            annotated_moves.append([token, ""])
        elif annotated_moves and token.startswith("{"):
            annotated_moves[-1][1] += token
    rows = []
    for ply, (token, comments) in enumerate(annotated_moves, 1):
        pawns = re.search(r"\[%eval (-?\d{1,4}(\.\d\d?)?)\]", comments, re.ASCII)
        mate = re.search(r"\[%eval #(-?\d{1,3})\]", comments, re.ASCII)
        clock = re.search(r"\[%clk (\d{1,3}):(\d\d):(\d\d)\]", comments, re.ASCII)
        seconds = clock and int(clock[1]) * 3600 + int(clock[2]) * 60 + int(clock[3])
        san = token.rstrip("!?")
        rows.append(
            {
                "ply": ply,
                "san": san,
                "mark": token[len(san) :],
                "clock_seconds": seconds,
            }
            | {
                "eval_cp": pawns and int(Decimal(pawns[1]) * 100),
                "mate_in": mate and int(mate[1]),
            }
        )
    return rows


def is_player(name: str | None) -> bool:
    return name not in (None, "", "?")


def game_date(game: dict) -> date | None:
    if not re.fullmatch(r"\d{4}\.\d\d\.\d\d", game["utc_date"] or "", re.ASCII):
        return None
    try:
        return date(*map(int, game["utc_date"].split(".")))
    except ValueError:
        return None


def sessions(games: list[dict]) -> list[dict]:
    events = []
    for game in games:
        day = game_date(game)
        time = game["utc_time"] or ""
        if day and re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d", time, re.ASCII):
            start = datetime.fromisoformat(f"{day}T{time}")
            events.append((game["white"], start, game["game_result"] == "1-0"))
            events.append((game["black"], start, game["game_result"] == "0-1"))
    rows = []
    for player, start, won in sorted(event for event in events if is_player(event[0])):
        same_player = rows and rows[-1]["player"] == player
        if not same_player or start - rows[-1]["session_end"] > timedelta(minutes=30):
            rows.append(
                {"player": player, "session_start": start, "games": 0, "wins": 0}
            )
        session = rows[-1]
        session.update(
            session_end=start, games=session["games"] + 1, wins=session["wins"] + won
        )
    return rows


def _all_players(games: list[dict]) -> set[str]:
    return {
        game[side]
        for game in games
        for side in ("white", "black")
        if is_player(game[side])
    }


def _get_player_results(games: list[dict]) -> list[tuple[str, str, float]]:
    """Return (player, opponent, score) for both sides of each finished game between distinct players."""
    results = []
    for game in games:
        white = game["white"]
        black = game["black"]
        score = WHITE_SCORE.get(game["game_result"])
        if (
            is_player(white)
            and is_player(black)
            and white != black
            and score is not None
        ):
            results += [(white, black, score), (black, white, 1 - score)]
    return results


def pools(games: list[dict]) -> list[dict]:
    components = {player: {player} for player in _all_players(games)}
    for game in games:
        white_pool = components.get(game["white"])
        black_pool = components.get(game["black"])
        if white_pool and black_pool and white_pool is not black_pool:
            components.update(dict.fromkeys(merged := white_pool | black_pool, merged))
    return [
        {"player": player, "pool": min(members), "pool_size": len(members)}
        for player, members in components.items()
    ]


def win_rank(games: list[dict]) -> list[dict]:
    edges = [
        (player, opponent)
        for player, opponent, score in _get_player_results(games)
        if score == 1
    ]
    wins = Counter(edge[0] for edge in edges)
    losses = Counter(edge[1] for edge in edges)
    players = {*wins, *losses}
    scores = {player: 1 / len(players) for player in players}
    for _ in range(20):
        dangling_mass = sum(scores[player] for player in players if not losses[player])
        contributions = {player: dangling_mass / len(players) for player in players}
        for winner, loser in edges:
            contributions[winner] += scores[loser] / losses[loser]
        scores = {
            player: 0.15 / len(players) + 0.85 * contributions[player]
            for player in players
        }
    return [
        {
            "player": player,
            "wins": wins[player],
            "losses": losses[player],
            "score": score,
        }
        for player, score in scores.items()
    ]


def win_chains(games: list[dict]) -> list[dict]:
    edges = {
        (player, opponent)
        for player, opponent, score in _get_player_results(games)
        if score == 1
    }
    visited = {
        game[side]: (0, None)
        for game in games
        for side in ("white", "black")
        if game[f"{side}_title"] == "GM"
    }
    while frontier := sorted(
        edge for edge in edges if edge[0] not in visited and edge[1] in visited
    ):
        for winner, loser in frontier:
            visited.setdefault(winner, (visited[loser][0] + 1, loser))
    return [
        dict(
            zip(
                ("player", "distance", "via"),
                (player, *visited.get(player, (None, None))),
            )
        )
        for player in _all_players(games)
    ]


def strengths(games: list[dict]) -> list[dict]:
    opponents = defaultdict(list)
    points = defaultdict(float)
    for player, opponent, score in _get_player_results(games):
        opponents[player].append(opponent)
        points[player] += score
    strength = dict.fromkeys(opponents, 1.0)
    for _ in range(20):
        strength = {
            player: (points[player] + 1)
            / (
                2 / (current + 1)
                + sum(1 / (current + strength[other]) for other in opponents[player])
            )
            for player, current in strength.items()
        }
    return [
        {"player": player, "games": len(opponents[player]), "points": points[player]}
        | {"strength": value, "rating": 1500 + 400 * math.log10(value)}
        for player, value in strength.items()
    ]


def weekly_ratings(games: list[dict]) -> list[dict]:
    games_by_week = defaultdict(list)
    ratings = defaultdict(lambda: 1500.0)
    history = []
    for game in games:
        if day := game_date(game):
            games_by_week[day - timedelta(days=day.weekday())].append(game)
    for week_start in sorted(games_by_week):
        residuals = defaultdict(list)
        for player, opponent, score in _get_player_results(games_by_week[week_start]):
            expected = 1 / (1 + 10 ** ((ratings[opponent] - ratings[player]) / 400))
            residuals[player].append(score - expected)
        for player, values in residuals.items():
            ratings[player] += min(20, 700 / len(values)) * sum(values)
            row = {"player": player, "week_start": week_start, "games": len(values)}
            history.append(row | {"rating": ratings[player]})
    return history
