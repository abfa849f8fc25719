"""Memoization of large column expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function of hashable arguments per SparkContext.

    Each expression node takes several JVM calls to build, which a streaming query would repeat every micro-batch.
    """

    @lru_cache
    def cached_build(_: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
