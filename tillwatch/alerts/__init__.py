"""SLO alerting rules, alert episodes, routing and notifications."""
