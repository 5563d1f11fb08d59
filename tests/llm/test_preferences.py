from __future__ import annotations

from tableprep.llm.preferences import format_preferences

TURNS = "pair_id long, turn int, role string, text string, prompt string"


def render(turns):
    return "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in turns)


def test_prompt_is_the_longest_common_beginning(spark):
    # Chat turns made up for the test.
    chats = {
        1: ([("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello!")], [("system", "Be kind."), ("user", "Hi"), ("assistant", "What?")]),
        2: ([("user", "a"), ("assistant", "b")], [("user", "a"), ("assistant", "b")]),
        3: ([("user", "a"), ("assistant", "b")], [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "é漢")]),
        4: ([("user", None), (None, "x")], [("user", None), ("assistant", "x")]),
        5: ([("user", "only chosen")], []),
        6: ([], [("user", "only rejected")]),
        None: ([("user", "p"), ("assistant", "q")], [("user", "r")]),
    }
    side = lambda k: [(p, i, r, t, "own") for p, both in chats.items() for i, (r, t) in enumerate(both[k]) for _ in range(2)]
    out = format_preferences(spark.createDataFrame(side(0), TURNS), spark.createDataFrame(side(1), TURNS))
    rows = {r.pair_id: r for r in out.collect()}
    assert set(rows) == set(chats)
    for pair, (good, bad) in chats.items():
        n = 0
        while n < min(len(good), len(bad)) and good[n] == bad[n]:
            n += 1
        r = rows[pair]
        assert (r.n_prompt_turns, r.prompt, r.chosen, r.rejected) == (n, render(good[:n]), render(good[n:]), render(bad[n:]))
        for text, mask, turns in ((r.chosen, r.chosen_mask, good[n:]), (r.rejected, r.rejected_mask, bad[n:])):
            at, learned = 0, ""
            for part in mask:
                learned += text[at : at + part.length] if part.train else ""
                at += part.length
            assert at == len(text)
            assert learned == "".join(f"{t}<|im_end|>\n" for role, t in turns if role == "assistant")


def test_no_python_and_empty_tables(spark):
    none = spark.createDataFrame([], TURNS)
    out = format_preferences(none, none)
    assert out.count() == 0
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()
