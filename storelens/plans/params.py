"""Dates, segments and page lists of the board analysis.

The reports answer questions asked on 2012-11-27 about the shop's first
eight months, so every board report shares these values. They are plain
arguments of the operators; only the named board queries fix them here.
"""

from __future__ import annotations

# Report date: sessions from this instant on are left out (exclusive bound).
CUTOFF = "2012-11-27 00:00:00"

# Landing-page test (home page against /lander-1), both ends included, so the
# instant 2012-07-29 00:00:00 still belongs to the test.
LANDER_TEST_START = "2012-06-19 00:00:00"
LANDER_TEST_END = "2012-07-29 00:00:00"

# Funnel window of the landing-page test, both ends included; the end is the
# first instant of 2012-07-28, so nearly all of that day is out.
FUNNEL_START = "2012-06-19 00:00:00"
FUNNEL_END = "2012-07-28 00:00:00"

# Billing-page test (/billing against /billing-2): launch, and the first
# instant after its last day (2012-11-10), an exclusive bound.
BILLING_LAUNCH = "2012-09-10 00:00:00"
BILLING_TEST_END = "2012-11-11 00:00:00"

# Start of "the past month" before the report date, for the billing impact.
PAST_MONTH_START = "2012-10-27 00:00:00"

# The segment the landing-page test ran on.
TEST_SOURCE = "gsearch"
TEST_CAMPAIGN = "nonbrand"

# Paid sources and the search engines named in referrers.
SOURCES = ("gsearch", "bsearch", "socialbook")
SEARCH_ENGINES = ("gsearch", "bsearch")

# Landing pages of the landing-page test: control, then variant.
HOME = "/home"
LANDER = "/lander-1"

# Billing pages of the billing test: control, then variant.
BILLING = "/billing"
BILLING_2 = "/billing-2"
BILLING_PAGES = (BILLING, BILLING_2)

# The seven funnel steps of the board funnel, in order, as output column stem
# and the pages counted at that step. The funnel counts only the old billing
# page at step six.
FUNNEL_STEPS = (
    ("homepage", ("/home", "/lander-1")),
    ("products", ("/products",)),
    ("mrfuzzy", ("/the-original-mr-fuzzy",)),
    ("cart", ("/cart",)),
    ("shipping", ("/shipping",)),
    ("billing", ("/billing",)),
    ("thank_you", ("/thank-you-for-your-order",)),
)

# Depth reached in a session: step number and its pages; both billing pages
# count as step six.
DEPTH_STEPS = (
    (1, ("/home", "/lander-1")),
    (2, ("/products",)),
    (3, ("/the-original-mr-fuzzy",)),
    (4, ("/cart",)),
    (5, ("/shipping",)),
    (6, ("/billing", "/billing-2")),
    (7, ("/thank-you-for-your-order",)),
)

# Pages whose first appearance dates a page test.
TESTED_PAGES = ("/lander-1", "/billing-2")

# Pages monitored by the live funnel counts.
MONITORED_PAGES = (
    "/home",
    "/lander-1",
    "/products",
    "/the-original-mr-fuzzy",
    "/cart",
    "/shipping",
    "/billing",
    "/billing-2",
    "/thank-you-for-your-order",
)
