"""Study area and default report parameters. Coordinates and distances are in projected metres."""

from trailgrid.model import Box, Circle, Season

CITY_BOX = Box(-339220.0, 4444725.0, -309375.0, 4478070.0)
# Split point of the city's quadrants: the centre of the box, with y truncated to a whole metre.
QUADRANT_SPLIT = (-324297.5, 4461397.0)
CITY_CENTRE = Circle(-322357.0, 4463408.0, 2000.0)

# Default proximity threshold, and the radii compared in radius sweeps.
NEAR_RADIUS = 100.0
SWEEP_RADII = (100, 200, 300, 400, 500)

HOTSPOT_SEASON = Season(
    years=(2007, 2008, 2009, 2010, 2011), first_month=2, last_month=6
)
REPORT_YEARS = (2008, 2009)

RESTAURANT_KEYWORD = "restaurant"
SAMPLE_FRACTION = 0.1
DEFAULT_SEED = 42


def get_quadrant_split(box: Box) -> tuple[float, float]:
    """Return the point that splits ``box`` into quadrants."""
    return QUADRANT_SPLIT if box == CITY_BOX else box.centre
