"""A minimal zone map for tests with hand-written event logs."""

from pathlib import Path
from tests.support import at, make_square_wkt, table

# Zones 1 to 5 form a row in one city, each one degree wide; zone 9 is in a separate city.
ZONES = [(n, "row", make_square_wkt(n, 0)) for n in range(1, 6)] + [
    (9, "far", make_square_wkt(50, 0))
]
