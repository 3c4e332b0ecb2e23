"""String constants defined by the marketing platform. They are always matched exactly."""

# Metric names; a metric is a type of event.
RECEIVED = "Received Email"
OPENED = "Opened Email"
CLICKED = "Clicked Email"
BOUNCED = "Bounced Email"
MARKED_SPAM = "Marked Email as Spam"
DROPPED = "Dropped Email"
ACTIVE_ON_SITE = "Active on Site"
VIEWED_PRODUCT = "Viewed Product"
PLACED_ORDER = "Placed Order"
SUBSCRIBED_TO_LIST = "Subscribed to List"
UNSUBSCRIBED_FROM_LIST = "Unsubscribed from List"

# Marketing consent statuses.
SUBSCRIBED = "SUBSCRIBED"
UNSUBSCRIBED = "UNSUBSCRIBED"

# Bounce type that marks an address as permanently undeliverable.
HARD_BOUNCE = "Hard"

# Aggregate measurements: event count, distinct profile count and total value.
COUNT = "count"
UNIQUE = "unique"
SUM_VALUE = "sum_value"

# Name of the message dimension in aggregate requests.
BY_MESSAGE = "$message"
