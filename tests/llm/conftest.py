import pytest

from tests.llm.support import random_text


@pytest.fixture(scope="session")
def odd_rows():
    """Return edge-case documents: null IDs, duplicate IDs and rows, and null, empty, blank or very long texts."""
    long_text = random_text("long", 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "one"),
        (5, random_text(5)),
        (5, random_text(5)),
        (5, random_text("same id")),
        (None, random_text(5)),
        (None, random_text("no id")),
        (None, None),
        (6, long_text),
        (7, f"{long_text} and an end"),
        (-(2**63), "İ Éa b \U0001f600 \x00 漢字 " * 9),
        (2**63 - 1, "İ Éa b \U0001f600 \x00 漢字 " * 8),
    ]
