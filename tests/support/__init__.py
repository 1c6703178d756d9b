"""Shared test utilities: input builders, row assertions and reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.rows")
