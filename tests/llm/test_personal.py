"""Personal data in long lines. All numbers and addresses are made up for the test."""

from yieldlab.llm.personal import find_personal, mask_text, train_field


def test_long_lists_on_one_line_are_found_whole():
    field = train_field()
    numbers = [f"555-{100 + i}-{4567 + i}" for i in range(300)]
    text = ", ".join(numbers)
    assert [text[s:e] for _, s, e in find_personal(text, field)[1]] == numbers
    assert mask_text(text, field) == ", ".join(["<phone>"] * 300)
    addresses = "; ".join(f"{a}nna [at] home{a} [dot] org" for a in "abcdefghijklmnopqrstuvwxyz" * 3)
    assert mask_text(addresses, field) == "; ".join(["<email>"] * 78)
