"""Tests for the library. All people, addresses and messages in the test data are fictional."""

import pytest

pytest.register_assert_rewrite("tests.support")
