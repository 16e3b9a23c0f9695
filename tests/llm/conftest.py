"""Fixtures that exercise the large-corpus code paths on small corpora."""

import pytest

from haulhouse.llm.support import parcels


@pytest.fixture(params=["direct", "relayed"])
def either_route(request, monkeypatch):
    """Run a test with the defaults, then with a relayed shuffle and a tiny combine buffer."""
    if request.param == "relayed":
        monkeypatch.setattr(parcels, "FAN_OUT", 16)
        monkeypatch.setattr(parcels, "GATHERED_BYTES", 4_000)
