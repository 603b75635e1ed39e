"""Recover who speaks in plain-text transcripts, and write them as canonical chat turns.

A transcript is a text whose lines are turns of a conversation, some led by a
speaker marker ("User:", "Q:", ">"), some not. A hidden Markov model reads it
line by line: the states are a role together with whether the line opens a turn
or goes on with it, and what is seen of a line is its marker, its length,
whether it asks something and whether a blank line stands before it. Viterbi's
method finds the likeliest roles for the whole transcript at once, so lines
without a marker are told by what surrounds them.

The model is counted from transcripts whose roles are known. Null and blank
transcripts have no turns. A transcript of any length is read whole; memory is a
few numbers a line. Repeated rows give equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.tasks import ship_by_value

ship_by_value(__name__)

ROLES = ("system", "user", "assistant")
STATES = tuple((role, opens) for role in ROLES for opens in (True, False))
# Common names of speakers, in lower case, by the kind of marker they make.
SPEAKERS = {
    "system": "system", "instructions": "system",
    "user": "user", "human": "user", "question": "user", "q": "user", "customer": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant", "a": "assistant", "agent": "assistant",
}
_MARKER = re.compile(r"\s*(?:\*\*|\[|<\|?|#+\s*)?([A-Za-z]{1,12})(?:\*\*|\]|\|?>)?\s*:(?:\*\*)?\s*")
_QUOTED = re.compile(r"\s*(?:>+|-)\s+")
# What is seen of a line: kind of marker, length in steps, a question, a blank line before it.
SEEN = (len(ROLES) + 2, 4, 2, 2)
TURNS = "array<struct<role:string,content:string>>"


def read_line(line: str) -> tuple[int, str]:
    """The kind of marker that leads a line (0 none, 1 a quote or dash, then by role) and the line without it."""
    if found := _MARKER.match(line):
        role = SPEAKERS.get(found[1].lower())
        if role:
            return 2 + ROLES.index(role), line[found.end() :]
    if found := _QUOTED.match(line):
        return 1, line[found.end() :]
    return 0, line


def observe(text: str | None) -> tuple[np.ndarray, list[tuple[str, str]], list[bool]]:
    """What is seen of every line that isn't blank, the lines without and with markers, and whether a blank line precedes each."""
    seen, lines, gaps, gap = [], [], [], False
    for line in (text or "").split("\n"):
        if not line.strip():
            gap = True
            continue
        marker, rest = read_line(line)
        length = min(3, len(rest) // 80)
        seen.append((marker, length, int(rest.rstrip().endswith("?")), int(gap)))
        lines.append((rest, line))
        gaps.append(gap)
        gap = False
    return np.array(seen, dtype=np.int64).reshape(-1, len(SEEN)), lines, gaps


@dataclass
class RoleModel:
    """Logarithms of the chances of the first state, of each next state, and of what each state shows."""

    start: np.ndarray
    follow: np.ndarray
    show: list[np.ndarray]

    def states(self, seen: np.ndarray) -> np.ndarray:
        """The likeliest sequence of states (Viterbi)."""
        shown = sum(table[:, seen[:, k]] for k, table in enumerate(self.show)).T
        back = np.zeros(shown.shape, np.int8)
        best = self.start + shown[0]
        for t in range(1, len(shown)):
            ways = best[:, None] + self.follow
            back[t] = ways.argmax(0)
            best = ways.max(0) + shown[t]
        path = np.empty(len(shown), np.int64)
        path[-1] = best.argmax()
        for t in range(len(shown) - 1, 0, -1):
            path[t - 1] = back[t, path[t]]
        return path


def fit(labelled: DataFrame) -> RoleModel:
    """Count a model from all rows of ``text, roles``.

    ``roles`` (array<string>) names the role of each line of ``text`` that isn't
    blank, with a ``+`` before it where the line opens a turn. Rows whose roles
    don't fit their lines are left out. The counts of a task are a few hundred numbers.
    """
    number = {("+" if opens else "") + role: i for i, (role, opens) in enumerate(STATES)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[tuple[str, int, int], int] = {}
        for batch in batches:
            for text, roles in zip(batch["text"], batch["roles"]):
                seen, _, _ = observe(text)
                if roles is None or len(roles) != len(seen) or not len(seen) or any(r not in number for r in roles):
                    continue
                states = [number[r] for r in roles]
                found = [("start", states[0], 0), *(("follow", a, b) for a, b in zip(states, states[1:]))]
                found += [(f"show{k}", s, int(v)) for s, row in zip(states, seen) for k, v in enumerate(row)]
                for key in found:
                    total[key] = total.get(key, 0) + 1
        yield pd.DataFrame([(*key, n) for key, n in total.items()], columns=["what", "state", "value", "n"])

    rows = labelled.select("text", "roles").mapInPandas(count, "what string, state int, value int, n long")
    counts = rows.groupBy("what", "state", "value").agg(F.sum("n").alias("n")).collect()
    n = len(STATES)
    tables = {"start": np.ones((n, 1)), "follow": np.ones((n, n))} | {f"show{k}": np.ones((n, size)) for k, size in enumerate(SEEN)}
    for r in counts:
        tables[r["what"]][r["state"], r["value"]] += r["n"]
    logs = {what: np.log(t / t.sum(1 if what != "start" else 0, keepdims=True)) for what, t in tables.items()}
    return RoleModel(logs["start"][:, 0], logs["follow"], [logs[f"show{k}"] for k in range(len(SEEN))])


def turns(text: str | None, model: RoleModel) -> list[tuple[str, str]]:
    """The turns of a transcript: role and content, neighbouring lines of a turn joined.

    Only the line that begins a turn loses its marker; in later lines it is a bullet, a quote or a word of the content.
    """
    seen, lines, gaps = observe(text)
    if not lines:
        return []
    out: list[tuple[str, list[str]]] = []
    for state, (rest, line), gap in zip(model.states(seen).tolist(), lines, gaps):
        role, opens = STATES[state]
        if opens or not out or out[-1][0] != role:
            out.append((role, [rest]))
        else:
            out[-1][1].append(("\n" if gap else "") + line)
    return [(role, "\n".join(parts).strip()) for role, parts in out]


def render(said: list[tuple[str, str]]) -> str:
    """Canonical form: each turn as ``<|role|>``, its content and ``<|end|>``; marks inside a content are spaced out."""
    return "".join(f"<|{role}|>\n{content.replace('<|', '< |')}\n<|end|>\n" for role, content in said)


def parse(transcripts: DataFrame, model: RoleModel, text: str = "text") -> DataFrame:
    """Add ``turns`` (array of ``role, content``) and ``chat``, the canonical text; columns of these names are replaced."""

    @F.pandas_udf(f"turns {TURNS}, chat string")
    def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            said = [turns(t, model) for t in texts]
            yield pd.DataFrame(
                {"turns": [[{"role": r, "content": c} for r, c in s] for s in said], "chat": [render(s) for s in said]}
            )

    kept = [F.col(f"`{c}`") for c in transcripts.columns if c not in ("turns", "chat")]
    rows = transcripts.select(*kept, parsed(F.col(text)).alias("_parsed"))
    return rows.select(*kept, F.col("_parsed.turns").alias("turns"), F.col("_parsed.chat").alias("chat"))
