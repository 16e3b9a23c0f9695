"""Domain constants and business rules for mine haulage."""

# Trip statuses in lifecycle order. IDLE means completed.
LOADING, HAULING, DUMPING, IDLE = STAGES = ("LOADING", "HAULING", "DUMPING", "IDLE")

# Material types that a truck can carry.
ORE, WASTE = MATERIALS = ("ORE", "WASTE")

# Keywords in a destination code that determine its dump type; the first match takes precedence.
CRUSHER, STOCKPILE = DUMP_TYPES = ("CRUSHER", "STOCKPILE")
UNKNOWN_DUMP = "UNKNOWN"

# Shift names, and the inclusive UTC hour range of the day shift.
DAY_SHIFT, NIGHT_SHIFT = "DAY", "NIGHT"
DAY_SHIFT_HOURS = (6, 17)

# Codes shared by multiple trucks, such as the contractor fleet.
SHARED_TRUCK_CODES = ("HT-POOL-000000",)

# A load-to-dump cycle longer than this is anomalous.
LONG_CYCLE_MINUTES = 120

# Cycle times outside this range indicate clock errors rather than slow trucks.
PLAUSIBLE_CYCLE_MINUTES = (1, 1440)

# The CDC source table and the topic its changes are published to.
CAPTURED_TABLE = "dispatch.haulage_trips"
TOPIC_PREFIX = "minecdc"
TRIP_TOPIC = f"{TOPIC_PREFIX}.{CAPTURED_TABLE}"
