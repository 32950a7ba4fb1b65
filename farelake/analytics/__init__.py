"""Reports and models built on the message topic and the data lake layers."""
