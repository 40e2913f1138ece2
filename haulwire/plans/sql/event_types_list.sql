SELECT event_type FROM event_topics
