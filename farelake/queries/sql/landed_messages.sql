SELECT value, date FROM {{shared/messages}}
