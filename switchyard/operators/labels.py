"""Fixed labels that the reports carry.

These strings appear in published reports and downstream dashboards filter
on them, so they are kept exactly as the analyses have always printed them.
"""

# Lifecycle flags of a customer within a scope (customer, launch date[, offer]).
NEW = "NEW"
LAPSED = "LAPSED"
EXISTING = "EXISTING"
CHECK = "CHECK"

# Sources of change in a gains-and-loss bridge.
SPENDING = "INCREMENTAL DUE TO SPENDING MORE/LESS"
NEW_CUSTOMERS = "INCREMENTAL DUE TO NEW CUSTOMERS"
SWITCHING = "SWITCHING"

# Constant label of the product universe the volumes are measured over.
UNIVERSE = "PROTEIN UNIVERSE"

# Suffix that turns a promoted family description into its assortment label.
PROMO_SUFFIX = "-On Promo week"

# Default for a missing node or product group.
OTHER = "Other"

# Period labels of the yearly analysis.
PRE = "PRE"
POST = "POST"

# Product groups used as the two segmentation axes, and their report labels.
POULTRY_GROUP = "Poultry"
RED_MEAT_GROUP = "Red meat"
POULTRY = "POULTRY"
RED_MEAT = "RED MEAT"
