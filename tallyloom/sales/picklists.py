"""CRM picklist values used by the sales and bookings rules."""

# Stages
CLOSED_WON = "Closed Won"
CLOSED_LOST = "Closed Lost"

# Record types; "Renewal" is an order type as well
COMMUNITY_RELATIONS = "Community Relations"
NEW_BUSINESS = "New Business"
PARTNER_DEAL = "Partnership Opportunity"
PARTNER_REVENUES = "Revenues via Partnerships"
PMC_LISTING = "PMC Listing"
RENEWAL = "Renewal"

# Order types
CLOUD_MIGRATION = "Cross-Sell - Cloud Migration"
CONVERSION = "Cross-Sell - Conversion"
DEBOOKING = "Debooking"
DOWNSELL = "Downsell - Beds/Modules"
NEW = "New"
OFF_CAMPUS = "Off Campus"
SERVICES_ONLY = "Services Only"

# Product families
SERVICE = "Service"

# Cancellation case outcomes
CASE_CLOSED = "Closed"
CASE_RETAINED = "Closed - Retained"
