"""Revisions of the training history against windows rebuilt run by run."""

import datetime as dt
import random
from collections import defaultdict

from courtcast.operators.revisions import matchup_revisions


def run_by_run(rows):
    """After every run, the rows behind each paired game's form, both sides together."""
    added, windows, changed = {}, {}, defaultdict(list)
    for run in sorted({r[3] for r in rows}):
        seen, history = [r for r in rows if r[3] <= run], defaultdict(list)
        for game, code, date, *_ in sorted(seen, key=lambda r: (r[2], r[0])):
            history[code].append((date, game))
        sides = defaultdict(list)
        for game, code, date, _, home, name in seen:
            if name:
                at = history[code].index((date, game))
                sides[game].append((home, code, tuple(history[code][max(at - 4, 0):at + 1])))
        for game, both in sides.items():
            if len(both) == 2:
                if game in added and windows[game] != sorted(both, key=str):
                    changed[game].append(run)
                added.setdefault(game, run)
                windows[game] = sorted(both, key=str)
    return sorted((g, day, max(changed[g], default=None), len(changed[g])) for g, day in added.items())


def test_revisions_equal_windows_rebuilt_after_every_run(spark):
    rng, first, rows = random.Random(3), dt.date(2026, 1, 1), []
    for game in range(1, 160):
        date = first + dt.timedelta(days=game // 4)
        for home, code in enumerate(rng.sample(["A", "B", "C", "D", None], 2)):
            late = rng.choice([0] * 12 + [1, 2, 5, 17, 40])
            rows.append((game, code, date, date + dt.timedelta(days=1 + late), home, rng.choice(["x"] * 20 + [""])))
    games = spark.createDataFrame(rows, "game_id long, team_code string, game_date date, run date, is_home int, team_name string")
    want = run_by_run(rows)
    assert sorted(map(tuple, matchup_revisions(games).collect())) == want
    assert sum(r[3] for r in want) > 50
