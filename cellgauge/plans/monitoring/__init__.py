"""Network monitoring jobs: alerts, anomalies, congestion and handover failure zones."""
