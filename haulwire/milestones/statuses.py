"""The carrier's milestone status codes."""

SHIPPER_STOP, CONSIGNEE_STOP = 1, 2

# Maps each known status code to its description and the stop where it occurs.
STATUSES = {
    "APU": ("PICK UP ATTEMPT", SHIPPER_STOP),
    "SER": ("SHIPMENT EN ROUTE", SHIPPER_STOP),
    "COB": ("INTRANSIT", SHIPPER_STOP),
    "REF": ("SHIPMENT REFUSED", SHIPPER_STOP),
    "APL": ("ONSITE", SHIPPER_STOP),
    "WEB": ("NEW WEB SHIPMENT", SHIPPER_STOP),
    "SOS": ("EMERGENCY WEATHER DELAY", SHIPPER_STOP),
    "SDE": ("SHIPMENT DELAYED", SHIPPER_STOP),
    "DGW": ("SHIPMENT DEPARTED GATEWAY", SHIPPER_STOP),
    "TTC": ("LOADED", SHIPPER_STOP),
    "NEW": ("NEW SHIPMENT", SHIPPER_STOP),
    "SRS": ("SHIPMENT RETURNED TO SHIPPER", SHIPPER_STOP),
    "TPC": ("TRANSFER TO PARTNER CARRIER", SHIPPER_STOP),
    "PUP": ("PICKED UP", SHIPPER_STOP),
    "CAN": ("CANCELLED", SHIPPER_STOP),
    "OSD": ("SHIPMENT DAMAGED", SHIPPER_STOP),
    "RCS": ("RECONSIGNED", SHIPPER_STOP),
    "LOD": ("LOADED", SHIPPER_STOP),
    "AAG": ("ARRIVED AT DESTINATION GATEWAY", CONSIGNEE_STOP),
    "AAO": ("ARRIVED AT CARRIER DESTINATION", CONSIGNEE_STOP),
    "AAD": ("ARRIVED AT DESTINATION", CONSIGNEE_STOP),
    "OFD": ("OUT FOR DELIVERY", CONSIGNEE_STOP),
    "ADL": ("DELIVERY ATTEMPTED", CONSIGNEE_STOP),
    "DEL": ("DELIVERED", CONSIGNEE_STOP),
    "ED": ("ESTIMATED DELIVERY", CONSIGNEE_STOP),
    "APD": ("DELIVERY APPOINTMENT SCHEDULED", CONSIGNEE_STOP),
    "DAR": ("DELIVERY APPOINTMENT REQUESTED", CONSIGNEE_STOP),
    "HAW": ("HELD AT WAREHOUSE", CONSIGNEE_STOP),
    "DAS": ("DELIVERY APPOINTMENT SECURED", CONSIGNEE_STOP),
}
