"""DataFrame operators: reports, pay rules, planning, audit, feed and checks."""
