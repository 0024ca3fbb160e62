"""Tests for reelbook. All rows, texts and URLs that they build are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
