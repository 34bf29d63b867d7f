import random
from hashlib import sha256

import pytest

from tillsight.llm import conversation_repair as cr


def cheapest(turns):
    """The cost and letters of the best repair, from the last turn backwards over whole strings."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    def closed(best):
        for _ in range(3):
            best = {s: min(best[s], (best[n][0] + 5, "I" + best[n][1])) for s, n in follows.items()}
        return best

    never = (10 ** 9, "")
    best = closed({"": (0, ""), "s": never, "u": never, "a": (0, "")})
    for role, _, fault in reversed(turns):
        here = {}
        for state, n in follows.items():
            options = [(best[state][0] + 2, "D" + best[state][1])]
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                options.append((best[n][0] + more + (role[0] != n), ("K" if role[0] == n else "R") + best[n][1]))
                if state == "" and role[0] == "s":
                    options.append((best["s"][0] + more, "K" + best["s"][1]))
            here[state] = min(options)
        best = closed(here)
    return best[""]


@pytest.mark.parametrize("settle", [3, 1024])
def test_repairs_are_the_cheapest_and_first_in_order(monkeypatch, settle):
    monkeypatch.setattr(cr, "SETTLE_TURNS", settle)
    rng = random.Random(5)
    for _ in range(3000):
        turns = [(rng.choice(["system", "user", "assistant", "user", "assistant", " "]), str(i),
                  rng.choice(["", "", "truncated", "blank", "duplicate"])) for i in range(rng.randint(0, 14))]
        edits = list(cr.repairs(turns))
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits)) == cheapest(turns), turns
        roles = "".join(role[0] for letter, _, role, _ in edits if letter != "D")
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
        assert [e[3] for e in edits if e[0] != "I"] == [t[1] for t in turns]


def test_colliding_hashes_do_not_change_a_repair(monkeypatch):
    monkeypatch.setattr(cr, "PRIME", 2)
    turns = [(r, "x", f) for r, f in zip(["user", "assistant", "system"] * 9, ["", "truncated", "blank", "", ""] * 6)]
    edits = list(cr.repairs(turns))
    assert (sum(e[1] for e in edits), "".join(e[0] for e in edits)) == cheapest(turns)


def test_open_paths_of_a_long_conversation_are_settled_early():
    read = 0

    def turns():
        nonlocal read
        for i in range(20_000):
            read = i
            yield ("user", "assistant")[i % 2] if i % 7 else "system", "text.", "" if i % 5 else "truncated"

    written = [read for _ in cr.repairs(turns())]
    assert max(now - i for i, now in enumerate(written)) < 2 * cr.SETTLE_TURNS


#: Made-up chat turns with one of each fault.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "user", "Hi?"), (1, 5, "assistant", "Hello"),
         (1, 6, "assistant", " \n"), (2, None, None, "a."), (2, 3, "user", None), (None, 7, "user", "Lost!"),
         (None, 7, "user", "Lost!"), (3, 1, "user", "Só? "), (3, 2, "assistant", "Yes.")]


def test_audits_of_odd_turns(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, "
                                                                    "repeated string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 3, 4, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in cr.audit_conversations(turns, ids).collect()}

    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert got == {
        1: (2, 1, 1, 1, 2, 8, "RRDDD", digest("user:Be kind.\nassistant:Hi?")),
        2: (0, 1, 0, 0, 1, 4, "DD", digest("")),
        3: (0, 0, 0, 0, 0, 0, "KK", digest("user:Só? \nassistant:Yes.")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 1, 0, 1, 4, "DD", digest(""))}
    assert cr.audit_conversations(turns.limit(0)).count() == 0
    rows = [tuple(r) for r in cr.repair_conversations(turns).where("conv_id = 3").collect()]
    assert rows == [(3, 0, "user", "Só? ", "K"), (3, 1, "assistant", "Yes.", "K")]
