"""What packing keeps in memory, on words that the tests make up."""

from __future__ import annotations

import sys
from types import SimpleNamespace

from storelens.llm.packing import PartEncoder


def test_remembered_parts_take_bounded_memory():
    """However many different words the texts hold."""
    model = SimpleNamespace(tokenize=lambda letters: [SimpleNamespace(id=7)])
    parts, most = PartEncoder(SimpleNamespace(model=model)), 0
    for i in range(700_000):
        parts[f"part{i}"]
        most = max(most, len(parts))
    entry = sys.getsizeof("part123456") + sys.getsizeof(parts["part699999"])
    assert most * entry < 40 << 20
