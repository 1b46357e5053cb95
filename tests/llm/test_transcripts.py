import itertools
import time

import numpy as np
import pytest

from marquee.llm import transcripts as tr

# Made-up chats for these tests.
CHATS = [
    [("system", "Be brief."), ("user", "What is a hat?"), ("assistant", "A thing\nfor heads."), ("user", "Thanks")],
    [("user", "Where is it?"), ("assistant", "Over there, behind the very long wall that runs along the whole street and the park.")],
]
MARKS = [{"system": "System: ", "user": "User: ", "assistant": "Assistant: "}, {"system": "[system] ", "user": "Q: ", "assistant": "A: "}]


def lines(repeats=20):
    for n in range(repeats):
        for c, (chat, marks) in enumerate(itertools.product(CHATS, MARKS)):
            no = 0
            for role, text in chat:
                for i, line in enumerate(text.split("\n")):
                    yield 10 * n + c, no, (marks[role] if i == 0 and (n + no) % 7 else "") + line, role, i == 0
                    no += 1


@pytest.fixture(scope="module")
def model(spark):
    rows = [*lines(), (999, 0, None, "user", True), (998, 0, "x", "narrator", True)]
    return tr.learn_speakers(spark.createDataFrame(rows, "conv_id long, line_no int, line string, role string, starts boolean"))


def test_path_is_the_best_of_all_paths(model):
    first, change, features = model
    seen = tr.look_at(["Hello there", "A: no?", "", "more"])

    def score(path):
        steps = first[path[0]] + sum(change[a, b] for a, b in itertools.pairwise(path))
        return steps + sum(f[s, line[i]] for s, line in zip(path, seen, strict=True) for i, f in enumerate(features))

    best = max(itertools.product(range(tr.STATES), repeat=4), key=score)
    assert score(tr.most_probable_states(seen, model)) == pytest.approx(score(best))


@pytest.mark.parametrize(
    ("line", "speaker"),
    [("### User", "user"), ("<|im_start|>assistant", "assistant"), ("**Bot:** hi", "bot"), ("[ context ]: x", "context"), ("q - why", "q"), ("a-b", None), ("Users: x", None)],
)
def test_speaker_markers(line, speaker):
    marker = tr.MARKER.match(line)
    assert (marker and marker[1].lower()) == speaker


def test_lines_of_spaces_take_linear_time():
    begin = time.perf_counter()
    assert tr.look_at([" " * 1_000_000, "user" + " " * 1_000_000 + "x"]) == [(0, 0, 9, 0), (0, 0, 9, 1)]
    assert time.perf_counter() - begin < 1


def test_turns_and_their_rendering(spark, model):
    rows = [(c * 2 + m, "\n".join(marks[r] + t for r, t in chat), None) for c, chat in enumerate(CHATS) for m, marks in enumerate(MARKS)]
    rows += [(50, None, "x"), (51, " \n", "x"), (50, None, "x"), (52, "line\n" * 20_000, "x")]
    df = spark.createDataFrame(rows, "conv_id long, transcript string, turns string")
    got = {r.conv_id: r for r in tr.chat_turns(df, model).collect()}
    for i in range(4):
        assert [(t.role, t.text) for t in got[i].turns] == CHATS[i // 2]
    assert got[2].chat == "".join(f"<|{r}|>\n{t}<|end|>\n" for r, t in CHATS[1])
    assert (got[50].turns, got[50].chat, got[51].turns) == ([], "", [])
    assert sum(t.text.count("line") for t in got[52].turns) == 20_000
    assert tr.chat_turns(df.limit(0), model).collect() == []
    assert np.isfinite(tr.learn_speakers(spark.createDataFrame([], "conv_id long, line_no int, line string, role string, starts boolean"))[1]).all()
