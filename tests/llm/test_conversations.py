"""Conversations come back whole from their logs, and repairs cost as little as the best of all edits.

All conversations and logs are made up for the tests.
"""

import hashlib
import itertools
import random
import re

from credlake.llm import chat_repair, chats

LOG = "conv_id long, message long, seq long, event string, role string, text string"


def texts_of(pieces):
    """Role and text of each message, by conversation."""
    found = {}
    for row in pieces.collect():
        found.setdefault(row.conv_id, []).append(chats.parse(row.piece))
    return found


def test_events_fold_into_the_messages_that_remain(spark):
    log = [
        (1, 1, 1, "delta", "user", "Hel"), (1, 1, 2, "delta", None, "lo"),
        (1, 2, 3, "delta", "assistant", "No"), (1, 2, 4, "regenerate", None, None), (1, 2, 5, "delta", None, "Yes"),
        (1, 2, 5, "delta", None, "Yes"),  # delivered twice
        (1, 3, 6, "delta", "user", "oops"), (1, 3, 7, "remove", None, None),
        (1, 4, 8, "delta", "user", "a"), (1, 4, 9, "edit", None, "b"), (1, 4, 10, "delta", None, "c"),
        (2, 1, 1, "delta", None, None), (2, 2, 1, "remove", "user", None), (2, 2, 2, "edit", None, "back"),
        (2, 3, 1, None, "assistant", "unknown events change no text"),
        (None, None, None, "delta", "user", "no id"),
    ]
    random.Random(1).shuffle(log)
    frame = spark.createDataFrame([(*row, "x") for row in log], LOG + ", piece string")
    assert texts_of(chats.format_chats(frame)) == {
        1: [("user", "Hello"), ("assistant", "Yes"), ("user", "bc")],
        2: [("", ""), ("user", "back"), ("assistant", "")],
        None: [("user", "no id")],
    }


def test_an_empty_log_gives_no_conversations(spark):
    pieces = chats.format_chats(spark.createDataFrame([], LOG))
    assert chats.read_pieces(pieces).count() == 0


def test_texts_cannot_spell_marks_and_come_back_unchanged():
    rnd = random.Random(2)
    parts = ["<", "\\", "|im_end|>", "|im_start|>", "/s>", "s>", "[", "/INST]", "INST]", "SYS>>", "\n", "a", "<|im_end|>", "</s>"]
    for _ in range(3_000):
        role, text = ("".join(rnd.choices(parts, k=rnd.randrange(9))) for _ in range(2))
        piece, start, end = chats.render(role, text)
        assert chats.parse(piece) == (role, text)
        assert (start, end) == (None, None)
        assert piece.count(chats.START) == piece.count(chats.END) == 1
        assert not re.search(r"</?s>|\[/?INST\]|<<SYS>>", piece)
    piece, start, end = chats.render("assistant", "</s> ok")
    assert chats.unescape(piece[start:end]) == "</s> ok"


def test_digests_cover_each_conversation_in_order(spark):
    rnd = random.Random(3)
    talks = {c: [(rnd.choice(["user", "assistant", "system"]), rnd.choice(["é</s>", "", "x" * 50_000, "ok\n"]) + str(i))
                 for i in range(rnd.randrange(1, 40))] for c in range(30)}
    log = [(c, i, 0, "delta", role, text) for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    found = {r.conv_id: r for r in chats.read_pieces(chats.format_chats(spark.createDataFrame(log, LOG))).collect()}
    assert found.keys() == talks.keys()
    for c, talk in talks.items():
        learned = "".join(text for role, text in talk if role == "assistant")
        assert found[c].n_turns == len(talk)
        assert found[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in talk).encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert found[c].formatted_chars == sum(len(chats.render(r, t)[0]) for r, t in talk)


def cheapest_repair(messages):
    """Cost, letters and messages of the best repair, from all edits with up to two insertions in a row."""
    gaps = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    best = None
    faults, seen = [], set()
    for role, text in messages:
        blank, repeated = not text.strip(), (role, text) in seen
        seen.add((role, text))
        faults.append("D" if blank or repeated else "T" if text.strip()[-1] not in ".!?" else "")
    choices = [[("D", None)] if f == "D" else [("D", None), ("K", r), ("R", "user"), ("R", "assistant")]
               for (r, _), f in zip(messages, faults)]
    names = {"u": "user", "a": "assistant"}
    for picked in itertools.product(*choices):
        for added in itertools.product(gaps, repeat=len(messages) + 1):
            letters, left, cost = "", [], 0
            for i, gap in enumerate(added):
                letters += "I" * len(gap)
                cost += 5 * len(gap)
                left += [(names[g], "") for g in gap]
                if i < len(messages):
                    letter, role = picked[i]
                    letters += letter
                    cost += {"D": 2, "K": 0, "R": 1}[letter] + (5 if letter != "D" and faults[i] == "T" else 0)
                    left += [] if letter == "D" else [(role, messages[i][1])]
            if (best is None or (cost, letters) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in left)):
                best = (cost, letters, left)
    return best


def test_repairs_are_the_cheapest_and_first_of_all(spark):
    rnd = random.Random(4)
    talks = {c: [(rnd.choice(["user", "assistant", "system", "tool"]), rnd.choice(["", " \n", "cut", "One.", "Two!", "Three? "]))
                 for _ in range(rnd.randrange(1, 5))] for c in range(60)}
    rows = [(c, i, role, text, "x") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    edits = chat_repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string"))
    found = {r.conv_id: r for r in chat_repair.report(edits).collect()}
    for c, talk in talks.items():
        cost, letters, left = cheapest_repair(talk)
        assert (found[c].cost, found[c].audit) == (cost, letters), talk
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        assert found[c].repaired_sha256 == digest


def test_reports_count_faults_and_gaps(spark):
    rows = [
        (1, None, "user", "Hi."), (1, 2, "assistant", "Yo"), (1, 2, "assistant", "Yo"), (1, 5, None, None),
        (None, None, "user", "Alone."),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r.asDict() for r in chat_repair.report(chat_repair.repair(frame)).collect()}
    assert {k: found[1][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")} == {
        "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2}
    assert (found[None]["gaps"], found[None]["audit"], found[None]["cost"]) == (0, "D", 2)
    assert chat_repair.report(chat_repair.repair(frame.limit(0))).count() == 0


def test_a_long_sound_conversation_leaves_few_edits_open():
    repair, most, told = chat_repair.Repair(), 0, 0
    for i in range(5_000):
        told += len(list(repair.add("assistant" if i % 2 else "user", f"Text {i}.", None, i)))
        most = max(most, i + 1 - told)
    assert most < 10
    assert repair.finish()[0] == 0
