"""Code books: the labels the views show for coded columns.

The labels are part of each view's published contract and must stay exactly
as written here (case, spelling and spacing included).  An unlisted or null
code decodes to null unless a view gives a default.
"""

# Order status codes and labels.
ORDER_STATUS = {
    0: "Unassigned",
    1: "Allotted",
    2: "Message received",
    3: "Accepted",
    4: "Collected",
    5: "Delivered",
    6: "Rejected By Customer",
    7: "Undelivered",
    8: "Arrived",
    111: "Customer initiated delay",
    112: "Customer uncontactable",
    113: "Order not accepted by customer",
    302: "Cancelled",
    403: "Rider Deleted Order",
    404: "No Rider Found",
    503: "Rider Rejected Order",
}

# Payment mode codes and labels.
PAYMENT_MODE = {0: "Online", 1: "Cash", 2: "Card"}

# Order issue codes and labels; 0 means no issue.
ORDER_ISSUE = {
    0: "-",
    1: "Rider_not_reachable",
    2: "Rider_delayed",
    3: "Rider_not_groomed_properly",
    4: "Rider_not_carrying_float_money",
    5: "Rider_Misbehaved",
    6: "Delivery_delayed_by_rider",
    7: "Rider_not_reached",
    8: "Not_delivered",
    9: "Rider_not_assigned",
    10: "Rider_not_carrying_bag",
}

# Column-name stems for the per-issue pivots, in issue-code order 0..10.
ISSUE_COLUMNS = [
    "no_issue",
    "rider_not_reachable",
    "rider_delayed",
    "rider_not_groomed_properly",
    "rider_not_carrying_float_money",
    "rider_misbehaved",
    "delivery_delayed_by_rider",
    "rider_not_reached",
    "not_delivered",
    "rider_not_assigned",
    "rider_not_carrying_bag",
]

# Cancellation reason codes and labels.
CANCEL_REASON = {
    -1: "No reason specified",
    0: "Order Cancelled by Consumer",
    1: "No Rider Assigned",
    2: "Rider late for pickup",
    3: "Double Order Punched",
    4: "Other Reasons",
}

# Order source codes and labels; 9 is an e-commerce order.
ORDER_SOURCE = {
    0: "seller",
    1: "manager_new",
    2: "manager_old",
    3: "bulk_upload",
    4: "API",
    5: "OneClick",
    6: "RequestRider",
    7: "PickupDrop",
    8: "PickupDropApis",
    9: "ecom",
    10: "Scheduled_later",
}

# Seller and rider account status.
ACCOUNT_STATUS = {0: "Inactive", 1: "Active"}

# Outlet approval status.
OUTLET_STATUS = {0: "pending", 1: "approved", 2: "rejected"}

# Rider trip state.
RIDER_STATE = {0: "returning free", 1: "received message", 2: "out for pickup", 3: "out for delivery"}

# E-commerce shipment states, shared by the shipment and its state log.
SHIPMENT_STATE = {
    0: "NEW",
    1: "TO_BE_ASSIGNED",
    2: "ASSIGNED",
    3: "OUT_FOR_DELIVERY",
    4: "DELIVERED",
    5: "TO_BE_RETURNED",
    6: "CLOSED",
    7: "ASSIGNED_TO_CLUSTER",
    8: "LOST",
    9: "RECEIVED_AT_DC",
    10: "SCHEDULED",
    11: "CID",
    12: "CANCELLED",
    13: "NOT_CONTACTABLE",
    14: "NOT_ATTEMPTED",
    15: "RECEIVED_AT_HUB",
    16: "RETURNED_TO_CLIENT",
    17: "RTO",
    18: "RTD",
    19: "NDR_DEL",
}

# E-commerce shipment source.
SHIPMENT_SOURCE = {0: "ecom", 1: "API"}

# Rider shift types.
SHIFT_TYPE = {0: "4_hour_shift", 1: "9_hour_shift", 2: "11_hour_shift", 3: "Break_shift"}

# Attendance status in the daily attendance view; anything else is "Not Marked".
ATTENDANCE_STATUS = {
    0: "Present",
    1: "LWA",
    2: "LWOA",
    3: "sick leave with approval",
    4: "sick leave without approval",
    5: "Weekly off",
}
ATTENDANCE_DEFAULT = "Not Marked"

# Attendance status in the rider scorecard; anything else is "-".
SCORECARD_ATTENDANCE = {
    0: "Present",
    1: "LWA",
    2: "LWOA",
    3: "sick LEAVE WITH approval",
    4: "sick LEAVE without approval",
    5: "Weekly off",
    -1: "NOT Marked",
}
SCORECARD_ATTENDANCE_DEFAULT = "-"

# Support ticket codes.
TICKET_STATUS = {1: "Pending", 2: "Approved", 3: "Revoked", 4: "SuperRevoked"}
TICKET_TYPE = {1: "Rider", 2: "Seller"}
TICKET_FLAG = {1: "Unresolved", 2: "Resolved", 3: "Closed"}
TICKET_EXPIRED = {1: "yes", 2: "No"}
