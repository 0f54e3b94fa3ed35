import pytest

from daybook.llm.linking import TILE_SETS_CONF


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request, set_conf) -> None:
    """Run a test twice: with the default config, and with small tiles and blocks and broadcast joins disabled."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
        set_conf(TILE_SETS_CONF, 6)
