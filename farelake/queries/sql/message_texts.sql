SELECT value FROM {{shared/messages}}
