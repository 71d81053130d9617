"""Conversation repair against all possible repairs. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

from cardiolens.llm import conversation_repair as cr

TURNS = "conv_id long, turn long, role string, text string, place string"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append(None if re.findall(r"[^\x20\x09-\x0D]", text)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Tries every edit of every turn with every insertion between them."""
    options = []
    for (role, text), fault in zip(turns, faults(turns), strict=True):
        stays = 5 if fault == "truncated" else 0
        own = [("D", 2, [])]
        if fault not in ("blank", "duplicate"):
            own += [("K", stays, [(role, text)]), ("R", stays + 1, [("user", text)]), ("R", stays + 1, [("assistant", text)])]
        options.append(own)
    gap = [("I" * n, 5 * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    steps = [gap]
    for own in options:
        steps += [own, gap]
    best = None
    for choice in itertools.product(*steps):
        kept = [turn for _, _, turns in choice for turn in turns]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
            found = (sum(c[1] for c in choice), "".join(c[0] for c in choice), "\n".join(f"{r}:{t}" for r, t in kept))
            best = min(best or found, found)
    return best


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    conversations = [[(rng.choice(["user", "user", "assistant", "system", "tool"]), rng.choice(["a.", "b?", "c", "d!", " \n", "e."])) for _ in range(rng.randint(1, 3))] for _ in range(45)]
    conversations += [[("user", "a."), ("assistant", "b.")], [("system", "a.")], [("", "a.")]]
    rows = [(c, t, role, text, "extra") for c, turns in enumerate(conversations) for t, (role, text) in enumerate(turns)]
    report = cr.repair_report(cr.repair_conversations(spark.createDataFrame(rows, TURNS).repartition(3)))
    got = {r["conv_id"]: r for r in report.collect()}
    assert len(got) == len(conversations)
    for c, turns in enumerate(conversations):
        cost, audit, text = cheapest(turns)
        assert (got[c]["cost"], got[c]["audit"], got[c]["repaired_sha256"]) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]
        letters = "".join(role[:1] or "-" for role, _ in turns)
        assert got[c]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))


def test_long_conversations_stay_in_order(spark):
    turns = [("user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(5000)]
    odd = [(1, i, *t, "") for i, t in enumerate(turns) if i != 2001]
    odd += [(2, None, "user", "hi.", ""), (2, 7, None, None, ""), (2, 7, "assistant", "yes.", ""), (2, 9, "assistant", "yes.", ""), (None, 1, "system", "", "")]
    repaired = cr.repair_conversations(spark.createDataFrame(odd, TURNS))
    report = {r["conv_id"]: r.asDict() for r in cr.repair_report(repaired).collect()}
    # Turn 2001 is gone: one of the two questions around the gap goes as well.
    assert report[1]["audit"] == "K" * 2000 + "D" + "K" * 2998 and report[1]["cost"] == 2 and report[1]["gaps"] == report[1]["illegal"] == 1
    assert report[2]["audit"] == "KDKD" and (report[2]["gaps"], report[2]["blank"], report[2]["duplicate"], report[2]["illegal"]) == (1, 1, 1, 3)
    assert report[None]["audit"] == "D" and report[None]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    kept = repaired.where("conv_id = 2 AND edit != 'delete'").orderBy("place").collect()
    assert [(r["role"], r["text"]) for r in kept] == [("user", "hi."), ("assistant", "yes.")]
    assert cr.repair_conversations(spark.createDataFrame([], TURNS)).collect() == []
