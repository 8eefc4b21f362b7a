"""shopflow: Spark jobs for the data of a small online shop.

The shop is a gateway in front of auth, product and order services. Every
service action becomes a DataFrame operator over a table (or stream) of logged
requests: catalog listing and lookups, bulk and single orders, the JSON order
log, session tokens and the gateway's access, routing and outcome rules.
"""

__version__ = "0.1.0"
