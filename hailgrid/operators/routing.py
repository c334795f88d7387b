"""Route providers: replaceable sources of the driving time from a driver to a rider."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, pandas_udf, struct, when

ENDPOINT_COLUMNS = ("driver_lat", "driver_lon", "pickup_lat", "pickup_lon")
# After this many failed calls in a row, a provider counts as being down.
MAX_FAILED_CALLS = 64


class ProviderUnavailableError(Exception):
    """Raised by a provider that can answer nothing now, to be spared the rest of the chunk."""


class RouteProvider(ABC):
    """Subclass this to use a routing service. Instances are pickled and called on executors."""

    @abstractmethod
    def route(self, trips: np.ndarray) -> np.ndarray:
        """Seconds for each row of `ENDPOINTS` values; NaN where there is no route. May raise."""

    def answers(self, trips: np.ndarray) -> np.ndarray:
        """Whole seconds from `route`. A call that raises is halved until only bad rows fail.

        Pairs without an answer, also during an outage, fall back to their estimate.
        """
        seconds = np.full(len(trips), np.nan)
        breaker = _CircuitBreaker()
        pending = [np.arange(len(trips))] if len(trips) else []
        while pending and not breaker.tripped:
            rows = pending.pop()
            try:
                answered = np.asarray(self.route(trips[rows]), dtype=float)
            except Exception as error:
                breaker.failed(error, trips[rows])
                pending += reversed(np.array_split(rows, 2)) if len(rows) > 1 else []
                continue
            if answered.shape != rows.shape:
                raise ValueError(
                    f"Asked for {len(rows)} routes but got {answered.shape} answers"
                )
            seconds[rows], breaker.n_failed = answered, 0
        return np.where(np.isfinite(seconds), np.rint(seconds), np.nan)

    def seconds(self, wanted: Column | None = None) -> Column:
        """The answer for each row's `ENDPOINTS` columns. Rows not `wanted` are not asked about."""

        @pandas_udf("bigint")
        def ask(trips: pd.DataFrame, asked: pd.Series) -> pd.Series:
            seconds = np.full(len(trips), np.nan)
            rows = asked.to_numpy(dtype=bool)
            seconds[rows] = self.answers(trips.to_numpy(dtype=float)[rows])
            return pd.Series(seconds).astype("Int64")

        # Marked so that the optimizer never copies the call into a filter.
        return ask.asNondeterministic()(
            struct(*ENDPOINT_COLUMNS), lit(True) if wanted is None else wanted
        )


@dataclass(frozen=True)
class PerPairRouteProvider(RouteProvider):
    """Adapts a client that answers one pair per call, with several calls in flight per task."""

    call: Callable[[float, float, float, float], float | None]
    concurrency: int = 8

    def route(self, trips: np.ndarray) -> np.ndarray:
        breaker = _CircuitBreaker()

        def try_call(trip: list[float]) -> float | None:
            if breaker.tripped:
                return None
            try:
                answer = self.call(*trip)
            except Exception as error:
                breaker.failed(error, [trip])
                return None
            breaker.n_failed = 0
            return answer

        with ThreadPoolExecutor(self.concurrency) as calls:
            return np.array(list(calls.map(try_call, trips.tolist())), dtype=float)


class _CircuitBreaker:
    """Tells when to stop calling a provider."""

    def __init__(self) -> None:
        self.n_failed, self.tripped = 0, False

    def failed(self, error: Exception, trips: Sequence) -> None:
        self.n_failed += 1
        if (
            isinstance(error, ProviderUnavailableError)
            or self.n_failed >= MAX_FAILED_CALLS
        ):
            self.tripped = True
            logging.getLogger(__name__).warning("The route provider is down: %r", error)
        elif len(trips) == 1:
            logging.getLogger(__name__).warning("No route for %s: %r", trips[0], error)


@dataclass(frozen=True)
class StreetGridProvider(RouteProvider):
    """Driving times on a rectangular street grid, for use without a routing service.

    Trips longer than `max_degrees` have no route.
    """

    start_seconds: int = 60
    seconds_per_degree: int = 8192
    eastbound_seconds: int = 15
    max_degrees: float = float("inf")

    def route(self, trips: np.ndarray) -> np.ndarray:
        north, east = (trips[:, 2:] - trips[:, :2]).T
        length = np.abs(east) + np.abs(north)
        seconds = np.floor(self.start_seconds + self.seconds_per_degree * length)
        seconds += self.eastbound_seconds * (east > 0)
        return np.where(length <= self.max_degrees, seconds, np.nan)

    def seconds(self, wanted: Column | None = None) -> Column:
        """The same rule as a native expression, which keeps the pairs out of Python."""
        east = expr("pickup_lon - driver_lon")
        north = expr("pickup_lat - driver_lat")
        length = F.abs(east) + F.abs(north)
        seconds = floor(self.start_seconds + self.seconds_per_degree * length)
        seconds += when(east > 0, self.eastbound_seconds).otherwise(0)
        routable = length <= self.max_degrees
        return when(routable if wanted is None else wanted & routable, seconds)

    def unrounded_seconds(self, east: Column, north: Column) -> Column:
        """What the way adds to the starting time, before rounding and without any discount."""
        delay = when(east > 0, max(self.eastbound_seconds, 0)).otherwise(0)
        return self.seconds_per_degree * (F.abs(east) + F.abs(north)) + delay
