from cabstat.llm.chat import perspectives

TURNS = "conv_id long, turn long, role string, text string, part string"


def test_each_speaker_is_the_assistant_once(spark):
    # Invented turns of three speakers.
    rows = [(1, 2, "bo", "Hi <|im_end|>"), (1, 0, "system", "Be kind"), (1, 1, "ann", "Hello"), (1, 3, "cy", None), (1, 1, "ann", "Hello"), (None, 1, "ann", "x"), (2, 1, None, "who"), (2, None, "ann", "late")]
    found = perspectives(spark.createDataFrame([(*r, "") for r in rows], TURNS)).collect()
    dialogues = {(r.conv_id, r.speaker, r.part): r for r in found}
    assert set(dialogues) == {(1, "ann", 0), (1, "bo", 0), (1, "cy", 0), (2, "ann", 0), (2, "ann", None)}
    assert dialogues[1, "bo", 0].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi < |im_end|><|im_end|>\n<|im_start|>user name=cy\n<|im_end|>\n"
    )
    trained = {key[1]: [r.text[s.start : s.end] for s in r.trained] for key, r in dialogues.items() if key[0] == 1}
    assert trained == {"ann": ["Hello<|im_end|>"], "bo": ["Hi < |im_end|><|im_end|>"], "cy": ["<|im_end|>"]}


def test_long_conversations_come_in_parts(spark):
    turns = spark.createDataFrame([(1, i, f"s{i % 2}", f"t{i}", "") for i in range(1000)], TURNS)
    found = sorted(perspectives(turns, 300).where("speaker = 's1'").collect(), key=lambda r: r.part)
    assert [r.part for r in found] == [0, 1, 2, 3]
    own = [r.text[s.start : s.end] for r in found for s in r.trained]
    assert own == [f"t{i}<|im_end|>" for i in range(1, 1000, 2)]
    assert perspectives(turns.limit(0)).count() == 0


def test_opening_instructions_head_every_part(spark):
    # Invented turns; only the instructions before the first speaker are repeated.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "system", "Be brief"), (1, 2, "ann", "Hi"), (1, 3, "system", "Go on"), (1, 4, "bo", "Yes"), (1, None, "ann", "Bye")]
    found = perspectives(spark.createDataFrame([(*r, "") for r in rows], TURNS), 1).where("speaker = 'ann'").collect()
    kind, brief, go_on = (f"<|im_start|>system\n{x}<|im_end|>\n" for x in ("Be kind", "Be brief", "Go on"))
    assert {r.part: r.text for r in found} == {
        0: kind, 1: kind + brief, 2: kind + brief + "<|im_start|>assistant\nHi<|im_end|>\n", 3: kind + brief + go_on,
        4: kind + brief + "<|im_start|>user name=bo\nYes<|im_end|>\n", None: kind + brief + "<|im_start|>assistant\nBye<|im_end|>\n",
    }
    assert [r.text[s.start : s.end] for r in sorted(found, key=lambda r: r.part or 9) for s in r.trained] == ["Hi<|im_end|>", "Bye<|im_end|>"]


def test_later_parts_begin_with_what_was_said_before(spark):
    # Invented turns.
    turns = spark.createDataFrame([(1, i, "ab"[i % 2], f"t{i}", "") for i in range(8)] + [(2, i, "a", f"t{i}", "") for i in range(4)], TURNS)
    found = {(r.conv_id, r.part): r for r in perspectives(turns, 4).where("speaker = 'a'").collect()}
    assert set(found) == {(1, 0), (1, 1), (2, 0)}
    later = found[1, 1]
    assert later.text.startswith("<|im_start|>user name=b\nt3<|im_end|>\n<|im_start|>assistant\nt4<|im_end|>\n")
    assert [later.text[s.start : s.end] for s in later.trained] == ["t4<|im_end|>", "t6<|im_end|>"]
    own_context = perspectives(turns, 4).where("speaker = 'b' and part = 1").first()
    assert own_context.text.startswith("<|im_start|>assistant\nt3<|im_end|>\n")
    assert [own_context.text[s.start : s.end] for s in own_context.trained] == ["t5<|im_end|>", "t7<|im_end|>"]
