"""Chat turns from plain transcripts, by a hidden Markov model over their lines.

A transcript marks its speakers in many ways, and now and then not at all.  Every
line is observed through a few features: what kind of speaker marker it opens
with, whether it asks, how long it is, whether a blank line precedes it.  The
hidden state of a line is who speaks and whether the turn starts there.  How
states follow each other and what their lines look like is counted, in Spark,
over transcripts whose turns are known; the most probable states of a new
transcript are then found with the Viterbi algorithm and its turns rendered in
one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: States are role * 2 + (1 if the line continues a turn); a turn can only be continued by its own role.
STATES = 2 * len(ROLES)
SPEAKERS = {
    **dict.fromkeys(("system", "instructions", "instruction", "context", "setup"), 1),
    **dict.fromkeys(("user", "human", "customer", "question", "q", "me", "prompter"), 2),
    **dict.fromkeys(("assistant", "ai", "bot", "answer", "a", "agent", "model", "gpt"), 3),
}
# Runs of spaces are never given back, so a line of nothing but spaces is read in linear time.
MARKER = re.compile(
    r"\s*+(?:<\|(?:im_start\|>)?|###|\*\*|\[|<)?+\s*+(" + "|".join(sorted(SPEAKERS, key=len, reverse=True)) + r")\b\s*+"
    r"(?:\|>|\*\*:?|\]:?|>|:\*\*|:|(?<=\s)-\s|$)\s*+",
    re.IGNORECASE,
)
DASH = re.compile(r"\s*(?:[-–—*>]|\d+[.)])\s+")
WIDTHS = (5, 2, 10, 2)  # values of each feature


def look_at(lines: list[str]) -> list[tuple[int, int, int, int]]:
    """Features of each line: marker kind, whether it asks, its length class, whether a blank line precedes it."""
    out, blank = [], False
    for line in lines:
        marker = MARKER.match(line)
        kind = SPEAKERS[marker[1].lower()] if marker else 4 if DASH.match(line) else 0
        out.append((kind, int(line.rstrip().endswith("?")), min(9, len(line).bit_length()), int(blank)))
        blank = not line.strip()
    return out


def learn_speakers(lines: DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Log-probabilities of the first state, of state changes and of each feature by state.

    ``lines`` has ``conv_id, line_no, line, role`` and ``starts`` (whether a turn
    starts there).  Only counts by state leave Spark.  Rows with another role or a
    NULL are left out.  Every possibility counts once on top, so nothing is ruled
    out by too few examples, but a turn can't be continued by another role.
    """

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.array([look_at([line])[0] for line in batch["line"].to_pylist()]).reshape(-1, len(WIDTHS))
            columns = [pa.array(c, pa.int32()) for c in seen.T[:3]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("state", "before", "blank")), *columns], ["state", "before", "blank", "f0", "f1", "f2"])

    order = Window.partitionBy("conv_id").orderBy("line_no")
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1
    known = lines.where(F.col("role").isin(*ROLES) & F.col("line").isNotNull() & F.col("starts").isNotNull())
    known = known.withColumn("state", (role * 2 + F.when(F.col("starts"), 0).otherwise(1)).cast("int")).select(
        "line",
        "state",
        F.coalesce(F.lag("state").over(order), F.lit(-1)).alias("before"),
        F.coalesce((F.trim(F.lag("line").over(order)) == "").cast("int"), F.lit(0)).alias("blank"),
    )
    seen = known.mapInArrow(observe, "state int, before int, blank int, f0 int, f1 int, f2 int")
    first, change, features = np.ones(STATES), np.ones((STATES, STATES)), [np.ones((STATES, w)) for w in WIDTHS]
    for row in seen.groupBy(*seen.columns).count().collect():  # a few hundred rows: one for each combination of values
        state, before, blank, f0, f1, f2, n = row
        for table, value in zip(features, (f0, f1, f2, blank), strict=True):
            table[state, value] += n
        if before < 0:
            first[state] += n
        else:
            change[before, state] += n
    for state in range(1, STATES, 2):
        first[state] = 1e-9
        change[[s for s in range(STATES) if s // 2 != state // 2], state] = 1e-9
    share = lambda t: np.log(t / t.sum(axis=-1, keepdims=True))
    return share(first), share(change), [share(f) for f in features]


def most_probable_states(seen: list[tuple[int, ...]], model: tuple[np.ndarray, np.ndarray, list[np.ndarray]]) -> list[int]:
    """The Viterbi path through the lines' features."""
    first, change, features = model
    fits = sum(table[:, [line[i] for line in seen]] for i, table in enumerate(features)).T
    score, back = first + fits[0], []
    for fit in fits[1:]:
        through = score[:, None] + change
        back.append(through.argmax(axis=0))
        score = through.max(axis=0) + fit
    path = [int(score.argmax())]
    for best in reversed(back):
        path.append(int(best[path[-1]]))
    return path[::-1]


def read_turns(transcript: str, model: tuple[np.ndarray, np.ndarray, list[np.ndarray]]) -> list[tuple[str, str]]:
    """Role and text of each turn, without speaker markers."""
    lines = transcript.splitlines()
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, most_probable_states(look_at(lines), model) if lines else (), strict=True):
        if state % 2 == 0 or not turns:
            turns.append((ROLES[state // 2], []))
            marker = MARKER.match(line) or DASH.match(line)
            line = line[marker.end() :] if marker else line
        turns[-1][1].append(line)
    made = [(role, "\n".join(text).strip()) for role, text in turns]
    return [(role, text) for role, text in made if text]


def chat_turns(transcripts: DataFrame, model: tuple[np.ndarray, np.ndarray, list[np.ndarray]]) -> DataFrame:
    """``conv_id, turns, chat`` of every transcript (``conv_id, transcript``).

    ``turns`` lists role and text; ``chat`` renders them as ``<|role|>``, a line
    break, the text and ``<|end|>``, one turn after another.  A NULL or blank
    transcript has no turns and an empty chat; repeated rows are read one by one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"role": r, "text": t} for r, t in read_turns(x.as_py() or "", model)] for x in batch["transcript"]]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(found, kind)], ["conv_id", "turns"])

    kind = transcripts.schema["conv_id"].dataType.simpleString()
    turns = transcripts.select("conv_id", "transcript").mapInArrow(read, f"conv_id {kind}, turns array<struct<role: string, text: string>>")
    one = lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>\n"))
    return turns.withColumn("chat", F.array_join(F.transform("turns", one), ""))
